"""Groups of documents whose sets of word shingles have a high Jaccard similarity.

Shingles are put in one order for all documents, rare ones first.  Two sets as
similar as asked must then share a shingle in their first places (the prefix),
so documents meet by the shingles of their prefixes only.  Each meeting is
judged by the sizes of the sets, the places of the shared shingle, and how much
the rest after it must differ; what passes is compared once, shingle by shingle.

Documents with equal sets are one class and compared as one.  Where very many
classes meet at a shingle, they are first compared with one of them; classes
that are linked by then, directly or through others, need no comparison with
each other.  This repeats while it saves work, and what is left is compared pair
by pair, so no link between groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.batches import text_blocks
from ledgerlens.llm.components import connected_components
from ledgerlens.session import stored

# Shingle counts are kept in so many slots, by the first bits of the hash.  The
# table has this size for any corpus; it only decides which shingles count as rare.
SLOT_BITS = 18
# Pairs still open for each document at a shingle, from which on documents are
# first compared with one other each.
PAIRS_PER_ROW = 1

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LETTER = np.array([b + 33 if 65 <= b <= 90 else b + 1 for b in range(256)], np.uint64)
_LETTER[_SPACE] = 0


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(data: np.ndarray, ends: np.ndarray, words: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text of a block, ascending.

    ``data`` holds the texts' UTF-8 bytes back to back, ``ends`` their offsets.
    Words are parted by white space, with A to Z in lower case.  A text of fewer
    words has them all as one shingle, one without words has none.
    """
    before = np.ones(len(data), bool)
    before[1:] = _SPACE[data[:-1]]
    before[ends[:-1][ends[:-1] < len(data)]] = True
    starts = np.flatnonzero(before & ~_SPACE[data])
    if not len(starts):
        yield from (np.zeros(0, np.uint64) for _ in ends[1:])
        return
    data, ends = data[starts[0] :], np.maximum(ends - starts[0], 0)
    starts = starts - starts[0]
    place = np.arange(len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    powers = np.multiply.accumulate(np.full(int(place.max()) + 1, _MULTIPLIER))
    word = _mixed(np.add.reduceat(_LETTER[data] * powers[place], starts))
    # Windows that cross texts are computed too, but never taken.
    runs = np.zeros(len(word), np.uint64)
    for i in range(min(words, len(word))):
        runs[: len(word) - i] = _mixed(runs[: len(word) - i] + np.uint64(i + 1)) + word[i:]
    bounds = np.searchsorted(starts, ends).tolist()
    for low, high in zip(bounds, bounds[1:]):
        if high - low >= words:
            yield np.unique(_mixed(runs[low : high - words + 1]))
        else:
            yield np.frombuffer(xxhash.xxh64(word[low:high].tobytes()).digest(), np.uint64)[: high - low]


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _profiles(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``n_shingles`` and a 128-bit digest of the set of every
    document; and, in one more row for each task, ``counts`` of shingles by slot."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = np.zeros(1 << SLOT_BITS, np.int64)
        for rows, data, ends in text_blocks(batches):
            found = list(shingle_sets(data, ends, words))
            slots += np.bincount(_slot(np.concatenate(found)), minlength=len(slots))
            sizes = [len(shingles) for shingles in found]
            digests = [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in found]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.nulls(len(sizes), pa.list_(pa.int64()))],
                names,
            )
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()),
             pa.array([slots], pa.list_(pa.int64()))],
            names,
        )

    names = ["doc_id", "n_shingles", "digest", "counts"]
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, n_shingles bigint, digest binary, counts array<bigint>"
    )


def _rarity(profiles: DataFrame) -> tuple[np.ndarray, int]:
    """For each slot a small number that grows with its count, and the number
    from which a slot is so full that one shingle may fill it."""
    total = (
        profiles.where("counts IS NOT NULL")
        .select(F.posexplode("counts").alias("slot", "n"))
        .groupBy("slot")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros(1 << SLOT_BITS)
    counts[total["slot"].to_numpy()] = total["n"].to_numpy()
    levels = (4 * np.log2(counts + 1)).astype(np.uint8)
    return levels, int(4 * np.log2(8 * counts.mean() + 1000))


def _prefixes(
    docs: DataFrame, words: int, percent: int, levels: np.ndarray, frequent: int
) -> DataFrame:
    """A row for each shingle in each document's prefix: ``n`` shingles in the
    set, ``at`` the shingle's place, ``rest``, the parities of the number of later
    shingles in 64 parts of all shingles, and whether it is ``frequent``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, ends in text_blocks(batches):
            taken, sizes, places, rests, full, of = [], [], [], [], [], []
            for row, found in enumerate(shingle_sets(data, ends, words)):
                n = len(found)
                if not n:
                    continue
                level = levels[_slot(found)]
                order = np.argsort(level, kind="stable")
                found, level = found[order], level[order]
                length = n - -(-percent * n // 100) + 1
                parity = np.bitwise_xor.accumulate(np.uint64(1) << (found & np.uint64(63)))
                taken.append(found[:length])
                full.append(level[:length] >= frequent)
                rests.append((parity ^ parity[-1])[:length])
                places.append(np.arange(length, dtype=np.int32))
                sizes.append(np.full(length, n, np.int32))
                of.append(np.full(length, row))
            if taken:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(taken).view(np.int64)),
                     rows.column(0).take(pa.array(np.concatenate(of))),
                     pa.array(np.concatenate(sizes)), pa.array(np.concatenate(places)),
                     pa.array(np.concatenate(rests).view(np.int64)), pa.array(np.concatenate(full))],
                    ["shingle", "id", "n", "at", "rest", "frequent"],
                )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "shingle bigint, id bigint, n int, at int, rest bigint, frequent boolean"
    )


def _meetings(prefixes: DataFrame) -> DataFrame:
    """The rows whose shingle other documents have in their prefixes too.

    Rows of one shingle come together to see that; those of frequent shingles are
    taken to be shared and stay apart, so no task gets more than its part.
    """
    together = Window.partitionBy("shingle", F.when(F.col("frequent"), F.col("id")))
    return (
        prefixes.where("id IS NOT NULL")
        .select("*", F.min("id").over(together).alias("low"), F.max("id").over(together).alias("high"))
        .where("frequent OR low < high")
        .drop("low", "high", "frequent")
    )


def _may_be_similar(a: str, b: str, percent: int) -> Column:
    """Whether two documents can be similar enough if this is the first shingle, in
    the order of all, that both have.

    The shingles before it are then different ones, and at most the shorter rest
    can still be shared.  Parities that differ show shingles of the rest that only
    one of both has.
    """
    n, other = F.col(f"{a}.n").cast("bigint"), F.col(f"{b}.n").cast("bigint")
    at, place = F.col(f"{a}.at"), F.col(f"{b}.at")
    both = n + other
    most = F.least(n - at, other - place)
    apart = at + place + F.bit_count(F.col(f"{a}.rest").bitwiseXOR(F.col(f"{b}.rest")))
    return (
        (100 * F.least(n, other) >= percent * F.greatest(n, other))
        & ((100 + percent) * most >= percent * both)
        & ((100 + percent) * (both - apart) >= 2 * percent * both)
    )


def _verified(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` of ids whose whole texts are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, ends in text_blocks([batch], "first"):
                (_, other, stops), = text_blocks([rows], "second", 1 << 62)
                similar = []
                for one, two in zip(shingle_sets(data, ends, words), shingle_sets(other, stops, words)):
                    shared = len(np.intersect1d(one, two, assume_unique=True))
                    similar.append((100 + percent) * shared >= percent * (len(one) + len(two)))
                yield rows.select(["a", "b"]).filter(pa.array(similar))

    texts = docs.select(F.col("doc_id").cast("bigint").alias("id"), "text")
    one = texts.withColumnsRenamed({"id": "a", "text": "first"})
    two = texts.withColumnsRenamed({"id": "b", "text": "second"})
    return pairs.join(one, "a").join(two, "b").mapInArrow(run, "b bigint, a bigint").distinct()


def _open_shingles(members: DataFrame) -> DataFrame:
    """Shingles at which documents of different components meet, with the number
    of such pairs and of documents."""
    parts = members.groupBy("shingle", "component").agg(F.count("*").cast("double").alias("n"))
    return (
        parts.groupBy("shingle")
        .agg(F.sum("n").alias("documents"), F.sum(F.col("n") * F.col("n")).alias("settled"), F.count("*").alias("parts"))
        .where("parts > 1")
        .select("shingle", "documents", ((F.col("documents") ** 2 - F.col("settled")) / 2).alias("pairs"))
    )


def _links(members: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame | None:
    """Pairs of similar documents, enough to hold every group together.

    ``members`` has a row for each document and shingle at which it meets others.
    """
    row = F.struct("own", "id", "at", "n", "rest", "component")
    members = members.withColumn("component", F.col("id"))
    links = tried = tied = None
    before = np.inf
    for turn in count():
        meeting = stored(_open_shingles(members), "open-shingles")
        pairs, documents = meeting.agg(F.sum("pairs"), F.sum("documents")).first()
        if not pairs:
            break
        rows = members.join(meeting.select("shingle"), "shingle").select("shingle", row.alias("a"))
        last = pairs <= PAIRS_PER_ROW * documents or pairs > before / 2
        others = rows.select("shingle", F.col("a").alias("b"))
        if not last:
            # The document with the fewest shingles of its own, of any one component.
            pick = F.xxhash64("b.component", F.lit(turn)) if turn else F.lit(0)
            others = others.groupBy("shingle").agg(F.min(F.struct(pick, "b")).alias("first"))
            others = others.select("shingle", F.col("first.b").alias("b"))
        apart = (F.col("a.id") > F.col("b.id")) if last else (F.col("a.id") != F.col("b.id"))
        met = rows.join(others, "shingle").where(
            apart & (F.col("a.component") != F.col("b.component")) & _may_be_similar("a", "b", percent)
        )
        if last:
            met = met.select("a.id", F.col("b.id").alias("other")).distinct()
        else:
            met = met.groupBy("a.id").agg(F.min(F.struct("b.own", "b.id")).alias("b")).select("id", F.col("b.id").alias("other"))
        met = met.select(F.greatest("id", "other").alias("a"), F.least("id", "other").alias("b")).distinct()
        if tried is not None:
            met = met.join(tried, ["a", "b"], "left_anti")
        met = stored(met.select("a", "b"), "meeting-pairs")
        tried = met if tried is None else tried.union(met)
        found = stored(_verified(met, docs, words, percent), "similar-pairs")
        links = found if links is None else links.union(found)
        if last:
            break
        before = pairs
        tied = stored(connected_components(links), "similar-components")
        members = stored(
            members.drop("component")
            .join(tied, members["id"] == tied["node"], "left")
            .select("shingle", "id", "n", "at", "rest", "own", F.coalesce("component", "id").alias("component")),
            "meetings",
        )
    return links


def similar_groups(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Two documents are linked if the shingles they share are at least ``percent``
    of all shingles of both, each counted once; the component's id is the smallest
    ``doc_id`` reachable by links.  A text without words, or NULL, has no shingles
    and links with nothing.  Rows with one ``doc_id`` are one document, linked by
    any of its texts; rows without an id link nothing and have a NULL component.
    An empty table gives no rows.
    """
    profiles = stored(_profiles(docs, words), "shingle-profiles")
    known = profiles.where("counts IS NULL")
    classes = stored(
        known.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("class_id")),
        "shingle-classes",
    )
    chosen = classes.select(F.col("class_id").alias("id"))
    prefixes = _prefixes(docs, words, percent, *_rarity(profiles))
    shared = _meetings(prefixes).join(chosen, "id", "left_semi").distinct()
    # The shingles that a document has alone come first.
    own = F.min("at").over(Window.partitionBy("id"))
    members = stored(shared.withColumn("own", own), "meetings")
    placed = stored(known.join(classes, "digest", "left").select("doc_id", "n_shingles", "class_id"), "placed")
    # Rows that repeat an id tie the classes of their texts.
    repeated = placed.groupBy("doc_id").count().where("count > 1").select("doc_id")
    edges = placed.join(repeated, "doc_id").select(F.col("doc_id").alias("a"), F.col("class_id").alias("b"))
    links = _links(members, docs, words, percent)
    tied = connected_components(edges if links is None else edges.union(links))
    node = F.when(F.col("doc_id").isNotNull(), F.coalesce("class_id", "doc_id"))
    return (
        placed.withColumn("of", node)
        .join(tied, F.col("of") == tied["node"], "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "of").alias("component_id"))
    )
