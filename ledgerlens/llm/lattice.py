"""Document probabilities from a subword lattice.

A word is spelled by many sequences of the pieces of an existing tokenizer
vocabulary.  Its probability is the sum over all of them, found by one pass
over the word from left to right with sums of logarithms.  The pieces' scores
start from their order in the vocabulary and are fitted to the different
training words.  A word seen in training also has a path of its own, with its
share of the training tokens; the lattice gets the share of tokens that
training saw once, which is how often a new word is to be expected.

Documents in one language or style share words.  Training documents are
therefore grouped by their letters, and each group has word shares of its own.
A document is scored together with the group that its frequent words fit best.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.batches import text_blocks, texts_of
from ledgerlens.session import stored

# A word this part of all training tokens or more is frequent: at most so many
# words are, and tasks get their scores ahead instead of by a join.
FREQUENT_PART = 20_000
# Weight of the vocabulary's own order against the training words, in pieces,
# and rounds of fitting.
PRIOR_PIECES = 100.0
ROUNDS = 2
# Groups of documents, and the part of a group's words that follows the whole
# corpus instead.
GROUPS = 8
COMMON_PART = 0.02
WORD_START = "▁".encode()
# Different words that a task counts before it hands them on, and cells of words
# spelled together.
COUNTED_WORDS = 200_000
CELLS = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = np.uint64(44)


def read_pieces(path: str) -> list[bytes]:
    """The pieces of a SentencePiece vocabulary file in its order of score,
    best first.  Bytes that no piece spells stand last."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = [
        i
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    ]
    ids.sort(key=lambda i: -model.get_score(i))
    pieces = dict.fromkeys(model.id_to_piece(i).encode() for i in ids)
    pieces.update(dict.fromkeys(bytes([i]) for i in range(256)))
    return list(pieces)


def order_scores(count: int) -> np.ndarray:
    """Log probabilities that fall with the place in the vocabulary."""
    shares = 1 / (np.arange(count) + 10.0)
    return np.log(shares / shares.sum())


class Lattice:
    """All spellings of words by pieces with log probabilities ``scores``."""

    def __init__(self, pieces: list[bytes], scores: np.ndarray):
        hashes = np.zeros(len(pieces), np.uint64)
        with np.errstate(over="ignore"):
            for i, piece in enumerate(pieces):
                value = 0
                for byte in piece:
                    value = (value * int(_BASE) + byte + 1) & 0xFFFFFFFFFFFFFFFF
                hashes[i] = value
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.filter = np.zeros(1 << 20, bool)
        self.filter[self.hashes >> _FILTER_BITS] = True
        self.longest = max(map(len, pieces))
        self.scores = scores

    def _arcs(self, letters: np.ndarray, sizes: np.ndarray) -> list[tuple]:
        """For each piece length: where pieces begin, in which word, and which
        they are, in order of place.  ``letters`` has a row for each place."""
        places = len(letters)
        hashed = np.zeros(letters.shape, np.uint64)
        arcs = []
        for size in range(1, min(self.longest, places) + 1):
            hashed = hashed[: places - size + 1] * _BASE + letters[size - 1 :] + np.uint64(1)
            at, word = np.nonzero(self.filter[hashed >> _FILTER_BITS])
            inside = at + size <= sizes[word]
            at, word = at[inside], word[inside]
            found = hashed[at, word]
            piece = np.searchsorted(self.hashes, found).clip(max=len(self.hashes) - 1)
            same = self.hashes[piece] == found
            at, word, piece = at[same], word[same], self.order[piece[same]]
            arcs.append((np.searchsorted(at, np.arange(places + 1)), at, word, piece))
        return arcs

    def _chunks(self, words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Words of like length side by side: their numbers, letters and sizes."""
        sizes = np.array([len(word) for word in words], np.int64) + len(WORD_START)
        order = np.argsort(-sizes, kind="stable")
        start = 0
        while start < len(order):
            width = int(sizes[order[start]])
            chosen = order[start : start + max(1, CELLS // width)]
            joined = b"".join((WORD_START + words[i]).ljust(width, b"\0") for i in chosen)
            letters = np.frombuffer(joined, np.uint8).reshape(len(chosen), width)
            yield chosen, np.ascontiguousarray(letters.T), sizes[chosen]
            start += len(chosen)

    def _forward(self, arcs: list[tuple], shape: tuple[int, int]) -> np.ndarray:
        reach = np.full((shape[0] + 1, shape[1]), -np.inf)
        reach[0] = 0
        for place in range(shape[0]):
            for size, (first, _, word, piece) in enumerate(arcs, 1):
                own = slice(first[place], first[place + 1])
                if own.start < own.stop:
                    to, score = word[own], self.scores[piece[own]]
                    reach[place + size, to] = np.logaddexp(
                        reach[place + size, to], reach[place, to] + score
                    )
        return reach

    def log_probabilities(self, words: list[bytes]) -> np.ndarray:
        """The natural logarithm of each word's probability."""
        result = np.zeros(len(words))
        for chosen, letters, sizes in self._chunks(words):
            reach = self._forward(self._arcs(letters, sizes), letters.shape)
            result[chosen] = reach[sizes, np.arange(len(sizes))]
        return result

    def expected_pieces(self, words: list[bytes]) -> np.ndarray:
        """How often each piece is used in the words' spellings, on average."""
        used = np.zeros(len(self.scores))
        for _, letters, sizes in self._chunks(words):
            arcs = self._arcs(letters, sizes)
            reach = self._forward(arcs, letters.shape)
            each = np.arange(len(sizes))
            rest = np.full_like(reach, -np.inf)
            rest[sizes, each] = 0
            for place in range(len(letters) - 1, -1, -1):
                for size, (first, _, word, piece) in enumerate(arcs, 1):
                    own = slice(first[place], first[place + 1])
                    if own.start < own.stop:
                        to, score = word[own], self.scores[piece[own]]
                        rest[place, to] = np.logaddexp(
                            rest[place, to], rest[place + size, to] + score
                        )
            whole = reach[sizes, each]
            for size, (_, at, word, piece) in enumerate(arcs, 1):
                share = reach[at, word] + self.scores[piece] + rest[at + size, word] - whole[word]
                used += np.bincount(piece, np.exp(share), len(used))
        return used


def letter_profiles(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One row for each text of a block: square roots of its bytes' shares.

    The highest bit is left out, which puts the bytes of accented letters
    among the rare control characters, digits and capitals.
    """
    texts = len(ends) - 1
    owner = np.repeat(np.arange(texts), np.diff(ends))
    counts = np.bincount(owner * 128 + (data & 127), minlength=texts * 128).reshape(texts, 128)
    return np.sqrt(counts / np.maximum(np.diff(ends), 1)[:, None])


def group_centres(docs: DataFrame) -> np.ndarray:
    """The mean letter profiles of up to ``GROUPS`` groups of like documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, ends in text_blocks(batches):
            rows = pa.array(list(letter_profiles(data, ends)), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([rows], ["profile"])

    profiles = docs.select("text").mapInArrow(run, "profile array<double>")
    # By rows, it also takes fewer different profiles than groups.
    model = KMeans(k=GROUPS, maxIter=10, seed=1, solver="row").fit(
        profiles.select(array_to_vector("profile").alias("features"))
    )
    return np.array(model.clusterCenters())


def count_words(docs: DataFrame, may_train: Column, centres: np.ndarray) -> DataFrame:
    """Every ``word`` with its number in each group of the documents that
    ``may_train`` (``in_0``, ``in_1``, ...) and in all of them (``learnt``).

    The empty word stands for the ends of documents.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted = {group: Counter() for group in range(-1, len(centres))}
        for rows, data, ends in text_blocks(batches):
            apart = (centres**2).sum(axis=1) / 2 - letter_profiles(data, ends) @ centres.T
            groups = np.where(rows.column(1).to_numpy(zero_copy_only=False), apart.argmin(axis=1), -1)
            for group, text in zip(groups.tolist(), texts_of(data, ends)):
                counted[group].update(text.lower().split())
                counted[group][b""] += 1
            if sum(map(len, counted.values())) > COUNTED_WORDS:
                yield from handed_on(counted)
        yield from handed_on(counted)

    def handed_on(counted: dict[int, Counter]) -> Iterator[pa.RecordBatch]:
        for group, words in counted.items():
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(words.keys(), pa.binary()),
                    pa.array(np.full(len(words), group, np.int32)),
                    pa.array(words.values(), pa.int64()),
                ],
                ["word", "group", "number"],
            )
            words.clear()

    def inside(group: int) -> Column:
        return F.sum(F.when(F.col("group") == group, F.col("number")).otherwise(0))

    return (
        docs.select("text", may_train.alias("trains"))
        .mapInArrow(run, "word binary, group int, number bigint")
        .groupBy("word")
        .agg(*[inside(group).alias(f"in_{group}") for group in range(len(centres))])
        .withColumn("learnt", sum(F.col(f"in_{group}") for group in range(len(centres))))
    )


def fit_pieces(words: DataFrame, pieces: list[bytes]) -> Lattice:
    """The lattice whose piece scores fit the different training words."""
    prior = order_scores(len(pieces))
    lattice = Lattice(pieces, prior)
    for _ in range(ROUNDS):
        shares = _used_pieces(words, lattice) + PRIOR_PIECES * np.exp(prior)
        lattice = Lattice(pieces, np.log(shares / shares.sum()))
    return lattice


def _used_pieces(words: DataFrame, lattice: Lattice) -> np.ndarray:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = np.zeros(len(lattice.scores))
        for batch in batches:
            used += lattice.expected_pieces(batch.column(0).to_pylist())
        found = np.flatnonzero(used)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(used[found])], ["piece", "used"])

    used = np.zeros(len(lattice.scores))
    # One row for each piece of the vocabulary.
    for piece, number in (
        words.where("learnt > 0 AND word != X''")
        .select("word")
        .mapInArrow(run, "piece bigint, used double")
        .groupBy("piece")
        .agg(F.sum("used"))
        .collect()
    ):
        used[piece] = number
    return used


def spell(words: DataFrame, lattice: Lattice) -> DataFrame:
    """The words with ``spelled``, the logarithm of their lattice probability."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spelled = lattice.log_probabilities(batch.column("word").to_pylist())
            yield batch.append_column("spelled", pa.array(spelled))

    schema = ", ".join(f"{name} {kind}" for name, kind in words.dtypes)
    return words.mapInArrow(run, f"{schema}, spelled double")


def score_documents(docs: DataFrame, may_train: Column, pieces: list[bytes]) -> DataFrame:
    """Log10 probabilities of every whole text, learnt where ``may_train`` holds.

    Returns ``doc_id``, ``n_tokens`` and ``n_known`` (words in lower case and
    one end, and those of them seen in training), ``train_tokens``,
    ``base_score`` (words alone, one added to every count) and ``score`` (the
    lattice).  A NULL text counts as empty: its only token is the end.
    """
    training = docs.where(may_train)
    centres = np.zeros((1, 128)) if training.isEmpty() else group_centres(training)
    words = stored(count_words(docs, may_train, centres), "word-counts")
    inside = [F.col(f"in_{group}") for group in range(len(centres))]
    ends = F.col("word") == F.lit(b"")
    # One row of sums: all tokens, different words, and for each group its
    # tokens, documents, and tokens that training saw once.
    total, different, *sums = (
        value or 0
        for value in words.agg(
            F.sum("learnt"),
            F.count_if(F.col("learnt") > 0),
            *[F.sum(number) for number in inside],
            *[F.sum(F.when(ends, number)) for number in inside],
            *[F.sum(F.when((F.col("learnt") == 1) & ~ends, number)) for number in inside],
        ).first()
    )
    tokens, documents, once = np.array(sums, float).reshape(3, -1)
    new = (once + 1) / (tokens + 2)
    likely = np.log((documents + 1) / (documents + 1).sum())

    def in_group(group: Column) -> Column:
        """The logarithm of a word's probability in a group."""

        def of_group(numbers: np.ndarray) -> Column:
            return F.lit(numbers.tolist())[group]

        own = F.array(*inside)[group] * of_group((1 - COMMON_PART) / np.maximum(tokens, 1))
        share = own + F.col("learnt") * (COMMON_PART / max(total, 1))
        known = F.log(of_group(new) * F.exp("spelled") + of_group(1 - new) * share)
        return F.when(F.col("learnt") > 0, known).otherwise(F.col("spelled") + of_group(np.log(new)))

    known = (F.col("learnt") > 0).cast("int")
    base = F.log10((F.col("learnt") + 1) / F.lit(float(total + different + 1)))
    spelled = stored(spell(words, fit_pieces(words, pieces)), "spelled-words")
    often = ((F.col("learnt") > 0) & (F.col("learnt") * FREQUENT_PART >= total)) | ends
    each = [in_group(F.lit(group)) for group in range(len(centres))]
    frequent = spelled.where(often).select("word", F.array(known, base, *each).alias("values")).collect()
    places = {bytes(row["word"]): place for place, row in enumerate(frequent)}
    table = np.array([row["values"] for row in frequent])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A text's rare words, and a row with the sums over its other tokens."""
        for rows, data, ends in text_blocks(batches):
            names, numbers, sums, many, groups, texts = [], [], [], [], [], []
            for row, text in enumerate(texts_of(data, ends)):
                found = text.lower().split()
                at, times = [places[b""]], [1]
                before = len(names)
                for word, number in Counter(found).items():
                    place = places.get(word)
                    if place is None:
                        names.append(word)
                        numbers.append(number)
                    else:
                        at.append(place)
                        times.append(number)
                sums += [None] * (len(names) - before)
                # No word holds a blank, so this row meets no other.
                names.append(b" %d" % row)
                numbers.append(len(found) + 1)
                own = np.array(times, float) @ table[at]
                fits = own[2:] + likely
                groups.append(int(np.argmax(fits)))
                sums.append([own[0], own[1], fits.max()])
                many.append(len(names) - before)
                texts.append(xxhash.xxh64_intdigest(text))
            of = np.repeat(np.arange(len(many)), many)
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column(0).take(pa.array(of)),
                    pa.array(np.array(texts, np.uint64).view(np.int64)[of]),
                    pa.array(np.array(groups, np.int32)[of]),
                    pa.array(names, pa.binary()),
                    pa.array(numbers, pa.int64()),
                    pa.array(sums, pa.list_(pa.float64())),
                ],
                ["doc_id", "text_hash", "group", "name", "number", "sums"],
            )

    parts = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        split, "doc_id bigint, text_hash bigint, group int, name binary, number bigint, sums array<double>"
    )
    # Rows with one id and text come together; each then gets an equal part.
    summed = (
        parts.join(spelled.where(~often), F.col("name") == F.col("word"), "left")
        .groupBy("doc_id", "text_hash")
        .agg(
            F.count("sums").cast("int").alias("rows"),
            F.max(F.when(F.col("sums").isNotNull(), F.col("number"))).alias("n_tokens"),
            F.sum(F.coalesce(F.col("sums")[0].cast("bigint"), F.col("number") * known)).alias("n_known"),
            F.sum(F.coalesce(F.col("sums")[1], F.col("number") * base)).alias("base_score"),
            F.sum(F.coalesce(F.col("sums")[2], F.col("number") * in_group(F.col("group")))).alias("log"),
        )
    )
    return summed.withColumn("row", F.explode(F.sequence(F.lit(1), "rows"))).select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") / F.col("rows")).cast("bigint").alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("base_score") / F.col("rows")).alias("base_score"),
        (F.col("log") / F.col("rows") / log(10)).alias("score"),
    )
