"""Alignment of the tokens that two tokenizers make of the same text.

The tokens of each tokenizer and the bytes they cover form a sparse 0/1 matrix.
The product of one tokenizer's matrix with the other's transpose has an entry for
every two tokens that share bytes.  Where neither token goes on into the next
entry, both tokenizers end a token at the same byte; these places cut the text
into groups.  The product of the matrices of groups and token ids then links the
tokens of each group.

Neither tokenizer joins a word to the space after it, so a text is taken as its
words, each with one space before it; each different word is aligned once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.batches import text_blocks, texts_of
from ledgerlens.session import stored

# Bytes of text whose token pairs are counted together before any shuffle.
COUNTED_BYTES = 4 << 20
# Characters of aligned words that a task remembers.
REMEMBERED = 4_000_000
# Characters tokenized in one call.
ENCODED = 200_000

_WORD_START = re.compile(r"(?<=\S) (?=\S)")
_ID_BITS = 32


class Sparse(NamedTuple):
    """A matrix in compressed rows: row i has the entries from ``starts[i]`` to
    ``starts[i + 1]``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def rows(self) -> np.ndarray:
        """The row of each entry."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def from_entries(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, height: int) -> Sparse:
    """The matrix of these entries; those at one place are added up."""
    step, across = np.diff(rows), np.diff(columns)
    if ((step < 0) | ((step == 0) & (across < 0))).any():
        order = np.lexsort((columns, rows))
        rows, columns, values = rows[order], columns[order], values[order]
        step, across = np.diff(rows), np.diff(columns)
    first = np.ones(len(rows), bool)
    first[1:] = (step != 0) | (across != 0)
    at = np.flatnonzero(first)
    sums = np.add.reduceat(values, at) if len(at) else values
    return Sparse(np.searchsorted(rows[at], np.arange(height + 1)), columns[at], sums)


def product(a: Sparse, b: Sparse) -> Sparse:
    """The matrix product, row by row: each entry of ``a`` brings in the row of
    ``b`` that its column names."""
    lengths = np.diff(b.starts)[a.columns]
    skipped = np.concatenate(([0], np.cumsum(lengths)[:-1])) if len(lengths) else lengths
    taken = np.repeat(b.starts[a.columns] - skipped, lengths) + np.arange(lengths.sum())
    return from_entries(
        np.repeat(a.rows(), lengths),
        b.columns[taken],
        np.repeat(a.values, lengths) * b.values[taken],
        len(a.starts) - 1,
    )


def _groups(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token of both tokenizers.

    ``ends_a`` and ``ends_b`` are the ascending ends of their tokens' bytes, with
    the same last one.
    """
    size = int(ends_a[-1])
    covered = np.concatenate(([0], ends_a))
    tokens = Sparse(covered, np.arange(size), np.ones(size, np.int64))
    # The other matrix transposed: each byte's row has the one token that covers it.
    of = np.repeat(np.arange(len(ends_b)), np.diff(ends_b, prepend=0))
    overlaps = product(tokens, Sparse(np.arange(size + 1), of, np.ones(size, np.int64)))
    rows = overlaps.rows()
    apart = np.concatenate(([False], (np.diff(rows) > 0) & (np.diff(overlaps.columns) > 0)))
    group = np.cumsum(apart)
    return group[overlaps.starts[:-1]], group[np.searchsorted(overlaps.columns, np.arange(len(ends_b)))]


class Aligned(NamedTuple):
    """Words' tokens by both tokenizers: in ``numbers`` a row for each word with its
    tokens of each and their groups; the groups as text; and the matrix of words and
    linked id pairs."""

    numbers: np.ndarray
    written: list[str]
    links: Sparse


def align_tokens(
    stops: np.ndarray, ids_a: np.ndarray, ends_a: np.ndarray, ids_b: np.ndarray, ends_b: np.ndarray
) -> Aligned:
    """Align the tokens of a text whose words end at the bytes ``stops``.

    Tokens come as ids and the bytes at which they end; both tokenizers end one
    where a word ends.
    """
    group_a, group_b = _groups(ends_a, ends_b)
    height = int(group_a[-1]) + 1
    # Groups by ids of the second tokenizer; ids of the first in a group by groups.
    by_group = from_entries(group_b, ids_b, np.ones(len(ids_b), np.int64), height)
    firsts = from_entries(group_a, ids_a, np.ones(len(ids_a), np.int64), height)
    of = firsts.rows()
    linked = product(Sparse(np.arange(len(of) + 1), of, firsts.values), by_group)
    row = linked.rows()
    last_a, last_b = np.searchsorted(ends_a, stops), np.searchsorted(ends_b, stops)
    groups = group_a[last_a] + 1
    links = from_entries(
        np.searchsorted(groups, of[row], "right"),
        firsts.columns[row] << _ID_BITS | linked.columns,
        linked.values,
        len(stops),
    )
    numbers = np.diff(np.stack([last_a + 1, last_b + 1, groups], axis=1), axis=0, prepend=0)
    sides = []
    for ids, group in ((ids_a, group_a), (ids_b, group_b)):
        names, cuts = list(map(str, ids.tolist())), np.searchsorted(group, np.arange(height + 1)).tolist()
        sides.append([
            names[low] if high - low == 1 else ",".join(names[low:high]) for low, high in zip(cuts, cuts[1:])
        ])
    texts = [f"{a}|{b}" for a, b in zip(*sides)]
    cuts = [0, *groups.tolist()]
    return Aligned(numbers, [";".join(texts[low:high]) for low, high in zip(cuts, cuts[1:])], links)


def byte_level_tokens(vocabulary: dict[str, int]) -> list[bytes]:
    """The bytes of each id of a byte-level vocabulary, whose tokens are written
    with one printable character for each byte: itself where it is printable,
    else the next one from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in plain]
    byte_of = {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(others)}
    found = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        found[i] = bytes(byte_of.get(letter, 0) for letter in token)
    return found


class TokenizerPair:
    """Aligns words by a byte-level BPE tokenizer and a SentencePiece model with
    byte fallback, given as the texts of their files."""

    def __init__(self, byte_bpe: str, piece_model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_str(byte_bpe)
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_proto=piece_model)
        self.bytes_a = byte_level_tokens(self.first.get_vocab())
        self.bytes_b = [
            bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("\u2581", " ").encode()
            for i, piece in enumerate(map(self.second.id_to_piece, range(self.second.vocab_size())))
        ]

        self.sizes_a, self.sizes_b = (np.array(list(map(len, own))) for own in (self.bytes_a, self.bytes_b))

    def align(self, words: list[str]) -> Iterator[Aligned]:
        """The alignment of the words, each with a space before it, in one or more
        parts; without tokens where those of one side don't spell a word."""
        # A word with white space at its ends would join its neighbours.
        apart = [i for i, word in enumerate(words) if not word[:1].strip() or not word[-1:].strip()]
        start = 0
        for i in apart:
            if start < i:
                yield from self._aligned(words[start:i])
            yield from self._aligned(words[i : i + 1])
            start = i + 1
        if start < len(words):
            yield from self._aligned(words[start:])

    def _aligned(self, words: list[str]) -> Iterator[Aligned]:
        text = " ".join(words)
        ids_a = self.first.encode(f" {text}", add_special_tokens=False).ids
        ids_b = self.second.encode(text, num_threads=1)
        spelled = [b"".join([known[i] for i in ids]) for known, ids in ((self.bytes_a, ids_a), (self.bytes_b, ids_b))]
        if spelled[0] == spelled[1] == f" {text}".encode():
            ids_a, ids_b = np.array(ids_a, np.int64), np.array(ids_b, np.int64)
            stops = np.cumsum([len(word.encode()) + 1 for word in words])
            yield align_tokens(
                stops, ids_a, np.cumsum(self.sizes_a[ids_a]), ids_b, np.cumsum(self.sizes_b[ids_b])
            )
        elif len(words) == 1:
            none = np.zeros(0, np.int64)
            yield Aligned(np.zeros((1, 3), np.int64), [""], Sparse(np.zeros(2, np.int64), none, none))
        else:
            half = len(words) // 2
            yield from self._aligned(words[:half])
            yield from self._aligned(words[half:])


class KnownWords:
    """Words aligned so far, by their number."""

    def __init__(self, tokenizers: TokenizerPair) -> None:
        self.tokenizers = tokenizers
        self.numbers = np.zeros((0, 3), np.int64)
        self.place: dict[str, int] = {}
        self.written: list[str] = []
        self.links = Sparse(np.zeros(1, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))
        self.size = 0

    def take_in(self) -> None:
        """Align the words that have a place but no alignment yet."""
        new = list(islice(self.place, len(self.written), None))
        found = [part for portion in _portions(new) for part in self.tokenizers.align(portion)]
        if not found:
            return
        self.size += sum(map(len, new))
        self.numbers = np.concatenate([self.numbers, *[part.numbers for part in found]])
        for part in found:
            self.written += part.written
        every = [self.links, *[part.links for part in found]]
        self.links = Sparse(
            np.cumsum(np.concatenate([[0], *[np.diff(links.starts) for links in every]])),
            np.concatenate([links.columns for links in every]),
            np.concatenate([links.values for links in every]),
        )


def _portions(words: list[str]) -> Iterator[list[str]]:
    """The words in runs of about ``ENCODED`` characters."""
    portion, size = [], 0
    for word in words:
        portion.append(word)
        size += len(word) + 1
        if size >= ENCODED:
            yield portion
            portion, size = [], 0
    if portion:
        yield portion


_LINKED = (
    "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
    "block bigint, links array<int>, times array<bigint>, pairs array<bigint>, held array<bigint>"
)


def _linked(docs: DataFrame, byte_bpe: str, piece_model: bytes) -> DataFrame:
    """A row for each document with its links, and one for each block of them.

    A block's row has the different id pairs linked in it (``pairs``) and the number of
    documents that hold each (``held``).  A document names its pairs by their
    place there (``links``), with how often it links each (``times``).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = TokenizerPair(byte_bpe, piece_model)
        known = KnownWords(tokenizers)
        first_block = TaskContext.get().partitionId() << 32
        for block, (rows, data, ends) in enumerate(text_blocks(batches, max_bytes=COUNTED_BYTES), first_block):
            if known.size > REMEMBERED:
                known = KnownWords(tokenizers)
            place = known.place
            texts = [
                [place.setdefault(word, len(place)) for word in _WORD_START.split(text.decode())] if text else []
                for text in texts_of(data, ends)
            ]
            known.take_in()
            lengths = np.array([len(own) for own in texts])
            of, words = np.repeat(np.arange(len(texts)), lengths), np.array(list(chain(*texts)), np.int64)
            # A text with a word that isn't spelled has no tokens at all.
            valid = lengths > 0
            valid[of[known.numbers[words, 0] == 0]] = False
            of, words = of[valid[of]], words[valid[of]]
            counted = from_entries(of, words, np.ones(len(of), np.int64), len(texts))
            links = product(counted, known.links)
            pairs, named, held = np.unique(links.columns, return_inverse=True, return_counts=True)
            bounds = np.searchsorted(of, np.arange(len(texts) + 1))
            sums = np.concatenate([np.zeros((1, 3), np.int64), np.cumsum(known.numbers[words], axis=0)])
            totals = np.concatenate(([0], np.cumsum(links.values)))
            digests = [
                hashlib.sha256(";".join([known.written[word] for word in own]).encode()).hexdigest() if right else ""
                for own, right in zip(texts, valid.tolist())
            ]
            offsets = pa.array(links.starts, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column(0),
                    *map(pa.array, (sums[bounds[1:]] - sums[bounds[:-1]]).T.copy()),
                    pa.array(totals[links.starts[1:]] - totals[links.starts[:-1]]),
                    pa.array(digests),
                    pa.array(np.full(len(texts), block)),
                    pa.ListArray.from_arrays(offsets, pa.array(named.astype(np.int32))),
                    pa.ListArray.from_arrays(offsets, pa.array(links.values)),
                    pa.nulls(len(texts), pa.list_(pa.int64())),
                    pa.nulls(len(texts), pa.list_(pa.int64())),
                ],
                names,
            )
            last = {"block": [block], "pairs": [pairs], "held": [held]}
            yield pa.RecordBatch.from_arrays(
                [pa.array(last.get(field.name, [None]), field.type) for field in kinds], names
            )

    kinds = pa.schema(
        [("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
         ("n_links", pa.int64()), ("groups_sha256", pa.string()), ("block", pa.int64()),
         ("links", pa.list_(pa.int32())), ("times", pa.list_(pa.int64())),
         ("pairs", pa.list_(pa.int64())), ("held", pa.list_(pa.int64()))]
    )
    names = kinds.names
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, _LINKED)


def _weighted(docs: pa.Table, pairs: pa.Table) -> pa.Table:
    """The documents of a block with sums over their links.  ``pairs`` has the
    corpus-wide count of each pair of the block, by its place."""
    counts = np.zeros((2, len(pairs)), np.int64)
    counts[:, pairs["place"].to_numpy()] = pairs["n"].to_numpy(), pairs["best"].to_numpy()
    links = docs["links"].combine_chunks()
    times = docs["times"].combine_chunks().flatten().to_numpy()
    ends = np.concatenate(([0], np.cumsum(links.value_lengths().to_numpy())))
    sums = np.zeros((2, len(times) + 1), np.int64)
    np.cumsum(counts[:, links.flatten().to_numpy()] * times, axis=1, out=sums[:, 1:])
    count_sum, n_best = sums[:, ends[1:]] - sums[:, ends[:-1]]
    kept = docs.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"])
    return (
        kept.append_column("n_best", pa.array(n_best))
        .append_column("count_sum", pa.array(count_sum))
        .append_column("groups_sha256", docs["groups_sha256"])
    )


def align_documents(docs: DataFrame, byte_bpe: str, piece_model: bytes) -> DataFrame:
    """How the tokens of two tokenizers align in every text.

    Returns ``doc_id``, the numbers of tokens (``n_a``, ``n_b``), of groups
    between common token ends and of links between tokens of a group; ``n_best``,
    the links whose id pair is linked in the most documents of all pairs with that
    first id; ``count_sum``, those numbers of documents added up over the links;
    and a digest of the groups, written ``a1,a2|b1;a3|b2``.

    ``byte_bpe`` is the JSON text of a byte-level BPE tokenizer that splits text
    before each space and word, ``piece_model`` a SentencePiece model with byte
    fallback; both are sent along with the job.  A NULL or empty text, or one that
    a tokenizer doesn't give back exactly, has no tokens: zeros and an empty
    digest.  Repeated rows count as documents of their own.
    """
    linked = stored(_linked(docs, byte_bpe, piece_model), "linked-tokens")
    pairs = linked.where("pairs IS NOT NULL").select(
        "block", F.posexplode(F.arrays_zip("pairs", "held")).alias("place", "pair")
    )
    totals = pairs.groupBy(F.col("pair.pairs").alias("id_pair")).agg(F.sum("pair.held").alias("n"))
    # At most one row for each id of the second tokenizer comes together here.
    of_first = Window.partitionBy(F.shiftright("id_pair", _ID_BITS))
    best = (F.col("n") == F.max("n").over(of_first)).cast("bigint")
    known = stored(totals.select("id_pair", "n", best.alias("best")), "token-pairs")
    looked_up = pairs.join(known, F.col("pair.pairs") == known["id_pair"]).select(
        F.col("block").alias("of_block"), "place", "n", "best"
    )
    return (
        linked.where("pairs IS NULL")
        .groupBy("block")
        .cogroup(looked_up.groupBy("of_block"))
        .applyInArrow(
            _weighted,
            "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, "
            "count_sum bigint, groups_sha256 string",
        )
    )
