"""Near-duplicate documents by SimHash.

A document's fingerprint has 64 bits; each is the majority vote of that bit
over the hashes of the document's word shingles.  Fingerprints that differ in
few bits belong to texts that share most shingles.  To find them, the 64 bits
are cut into blocks.  Two fingerprints that differ in at most k bits agree on
all but k blocks, so with k + 2 blocks every close pair agrees on two whole
blocks; fingerprints meet by each choice of two blocks, and the pairs that
meet are checked bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.batches import text_blocks, texts_of
from ledgerlens.llm.components import connected_components
from ledgerlens.session import stored

HASH_SEED = 42
# Blocks that meeting fingerprints agree on: more make meetings by chance
# rarer and the table of meeting places longer.
SHARED_BLOCKS = 2
# Fingerprints of one meeting place that a task compares at once; a fuller
# place is cut into parts, and every two parts are compared in a task.
PLACE_SIZE = 20_000


def shingle_hashes(text: bytes, words: int) -> np.ndarray:
    """XXH64 of every run of ``words`` lower-cased (A to Z) words, joined by
    single spaces; a shorter text is one run, one without words has none."""
    found = text.lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    line = b" ".join(found)
    stops = np.cumsum([len(word) + 1 for word in found])
    starts = np.concatenate(([0], stops[:-1]))
    stops = stops[words - 1 :] if len(found) >= words else stops[-1:]
    digest = xxhash.xxh64_intdigest
    return np.fromiter(
        (digest(line[a:b], HASH_SEED) for a, b in zip(starts.tolist(), (stops - 1).tolist())),
        np.uint64,
        len(stops),
    )


def simhash(hashes: np.ndarray) -> int:
    """The bits set in more than half of the hashes; 0 if there are none."""
    if not len(hashes):
        return 0
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    votes = np.add.reduce(bits, axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def document_simhashes(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id`` and ``simhash`` (a bigint of the 64 bits) of every whole text;
    a NULL text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, ends in text_blocks(batches):
            values = [simhash(shingle_hashes(text, words)) for text in texts_of(data, ends)]
            bits = pa.array(np.array(values, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([rows.column(0), bits], ["doc_id", "simhash"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, simhash bigint"
    )


def _masks(max_bits: int) -> list[int]:
    """Every choice of ``SHARED_BLOCKS`` blocks of the 64 bits, as bit masks."""
    count = max_bits + SHARED_BLOCKS
    cuts = [64 * i // count for i in range(count + 1)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, SHARED_BLOCKS)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def _spanning_links(bits: np.ndarray, ids: np.ndarray, max_bits: int) -> list[np.ndarray]:
    """Enough links among fingerprints to hold together what is linked: each
    fingerprint is compared with those that no other has reached yet."""
    links = []
    while len(bits):
        reached, bits, ids = [(bits[0], ids[0])], bits[1:], ids[1:]
        while reached and len(bits):
            at, name = reached.pop()
            near = np.bitwise_count(bits ^ at) <= max_bits
            if near.any():
                links.append(np.stack([np.full(near.sum(), name), ids[near]]))
                reached.extend(zip(bits[near], ids[near]))
                bits, ids = bits[~near], ids[~near]
    return links


def _links(places: np.ndarray, bits: np.ndarray, ids: np.ndarray, max_bits: int) -> np.ndarray:
    """Pairs of ids that hold linked fingerprints of each place together.
    Rows come sorted by place."""
    edges = np.flatnonzero(np.diff(places)) + 1
    starts = np.concatenate(([0], edges))
    sizes = np.diff(np.concatenate((starts, [len(places)])))
    links = [np.zeros((2, 0), np.int64)]
    pairs = starts[sizes == 2]
    near = pairs[np.bitwise_count(bits[pairs] ^ bits[pairs + 1]) <= max_bits]
    links.append(np.stack([ids[near], ids[near + 1]]))
    for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
        own = slice(start, start + size)
        links += _spanning_links(bits[own], ids[own], max_bits)
    return np.concatenate(links, axis=1)


def _meet(prints: DataFrame, max_bits: int) -> DataFrame:
    """``place``, ``simhash`` and ``id``: each fingerprint at every place where
    it meets those that agree with it on some choice of blocks."""
    choices = F.array(
        *[
            F.xxhash64(F.lit(i), F.col("simhash").bitwiseAND(F.lit(mask)))
            for i, mask in enumerate(_masks(max_bits))
        ]
    )
    placed = prints.select(F.explode(choices).alias("place"), "simhash", "id")
    full = stored(
        placed.groupBy("place")
        .count()
        .where(F.col("count") > PLACE_SIZE)
        .select(F.col("place"), F.ceil(F.col("count") / PLACE_SIZE).cast("int").alias("parts")),
        "full-places",
    )
    part = F.pmod(F.xxhash64("simhash", F.lit(1)), "parts").cast("int")
    two = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda other: F.xxhash64("place", F.least(part, other), F.greatest(part, other)),
    )
    return placed.join(full, "place", "left").select(
        F.explode(F.when(F.col("parts").isNull(), F.array("place")).otherwise(two)).alias("place"),
        "simhash",
        "id",
    )


def simhash_groups(prints: DataFrame, max_bits: int) -> DataFrame:
    """``simhash`` and ``component_id`` of every different fingerprint.

    ``prints`` has ``doc_id`` and ``simhash``.  Fingerprints at most
    ``max_bits`` apart are linked, and so are those linked through others; the
    component's id is the smallest ``doc_id`` in it.  Equal fingerprints are
    taken together first, so copies cost one row however many there are.
    Rows with one ``doc_id`` are one document; a fingerprint seen only on rows
    without an id links nothing and has a NULL component.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((3, 0), np.int64)
        for batch in batches:
            rows = np.stack([batch.column(i).to_numpy() for i in range(3)])
            held = np.concatenate([held, rows], axis=1)
            # The last place may go on in the next batch.
            done = np.searchsorted(held[0], held[0, -1]) if held.shape[1] else 0
            if done:
                yield as_batch(held[:, :done])
                held = held[:, done:]
        if held.shape[1]:
            yield as_batch(held)

    def as_batch(rows: np.ndarray) -> pa.RecordBatch:
        places, bits, ids = rows
        a, b = _links(places, bits.view(np.uint64), ids, max_bits)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    unique = stored(prints.groupBy("simhash").agg(F.min("doc_id").alias("id")), "simhashes")
    met = _meet(unique.where("id IS NOT NULL"), max_bits)
    links = (
        met.repartition("place").sortWithinPartitions("place").mapInArrow(run, "a bigint, b bigint")
    )
    tied = connected_components(links)
    return unique.join(tied, unique["id"] == tied["node"], "left").select(
        "simhash", F.coalesce("component", "id").alias("component_id")
    )


def near_duplicates(docs: DataFrame, words: int, max_bits: int) -> DataFrame:
    """``doc_id``, ``simhash`` and ``component_id`` of every document; an empty
    table gives no rows, and texts without words share the fingerprint 0."""
    prints = stored(document_simhashes(docs, words), "document-simhashes")
    return prints.join(simhash_groups(prints, max_bits), "simhash").select(
        "doc_id", "simhash", "component_id"
    )


def keep_one_of_each_group(docs: DataFrame, words: int, max_bits: int) -> DataFrame:
    """The documents, all columns, without near copies of one that stays.

    The document with the smallest id of each group stays; of rows that share
    that id, one does.  Rows without an id stay: nothing tells them apart.
    """
    groups = near_duplicates(docs, words, max_bits)
    stays = groups.where("doc_id = component_id").select(F.col("doc_id").alias("id"))
    known = docs.where(docs["doc_id"].isNotNull())
    kept = known.join(stays, known["doc_id"] == stays["id"], "left_semi").dropDuplicates(["doc_id"])
    return kept.union(docs.where(docs["doc_id"].isNull()))
