"""Document fingerprints that tell how much of two texts is alike.

A text's byte triplets are hashed into buckets and counted.  The fingerprint
keeps, for each bucket, the quartile its count falls in (two bits), after one
byte for the text's length on a log scale.  Texts that share passages share
counts, so the share of quartile steps two fingerprints differ by measures how
unlike the texts are.  The three bytes of a triplet stand some bytes apart:
letters that are neighbours follow the habits of a language, which unrelated
texts share too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.batches import text_blocks

BUCKETS = 512
# Distances of a triplet's second and third byte from its first.
GAPS = (5, 11)
# Share of the likeness that a length far from the other's takes away at most.
LENGTH_WEIGHT = 0.1
_TABLES = np.random.RandomState(20_24).randint(0, BUCKETS, (3, 256)).astype(np.uint16)


def digest(text: bytes) -> np.ndarray:
    """The length code, then each bucket's quartile from 0 to 3.

    The text is followed by zero bytes so that every byte starts a triplet;
    an empty text has a digest of zeros.
    """
    padded = np.frombuffer(text + bytes(GAPS[1]), np.uint8)
    n = len(text)
    hashed = _TABLES[0][padded[:n]]
    hashed ^= _TABLES[1][padded[GAPS[0] : GAPS[0] + n]]
    hashed ^= _TABLES[2][padded[GAPS[1] : GAPS[1] + n]]
    counts = np.bincount(hashed, minlength=BUCKETS)
    cuts = [BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]
    codes = np.empty(BUCKETS + 1, np.int16)
    codes[0] = min(255, round(np.log1p(n) * 8))
    codes[1:] = (counts[:, None] > np.partition(counts, cuts)[cuts]).sum(axis=1)
    return codes


def to_hex(codes: np.ndarray) -> str:
    """A digest as text: two hex digits of length, then four buckets a byte."""
    fours = codes[1:].reshape(-1, 4).astype(np.uint8)
    packed = fours[:, 0] << 6 | fours[:, 1] << 4 | fours[:, 2] << 2 | fours[:, 3]
    return bytes([codes[0]]).hex() + packed.astype(np.uint8).tobytes().hex()


def from_hex(fingerprint: str) -> np.ndarray:
    """The digest that :func:`to_hex` wrote."""
    packed = np.frombuffer(bytes.fromhex(fingerprint), np.uint8)
    codes = np.empty(BUCKETS + 1, np.int16)
    codes[0] = packed[0]
    codes[1:] = (packed[1:, None] >> np.array([6, 4, 2, 0], np.uint8) & 3).ravel()
    return codes


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """From 1 (equal digests) to 0: one less the quartile steps between two
    digests as a share of the most there could be, lowered by up to
    ``LENGTH_WEIGHT`` as the lengths part."""
    most = int(np.maximum(a[1:], b[1:]).sum())
    apart = int(np.abs(a[1:] - b[1:]).sum()) / most if most else 0.0
    longer = min(1.0, abs(int(a[0]) - int(b[0])) / 16)
    return (1.0 - apart) * (1.0 - LENGTH_WEIGHT * longer)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every whole text (NULL: empty)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, ends in text_blocks(batches):
            texts = (data[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:]))
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array([to_hex(digest(t)) for t in texts], pa.string())],
                ["doc_id", "fingerprint"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint string")


def _in_blocks(docs: DataFrame, partitions: int) -> DataFrame:
    """Documents dealt into blocks of neighbouring ids, highest ids first, each
    block followed by a copy of the next block's first document (``guest``),
    so that every document meets its successor in one shuffle of the texts."""
    blocks = 4 * partitions
    cuts = docs.select(
        F.percentile_approx("doc_id", [i / blocks for i in range(1, blocks + 1)], 20 * blocks)
    ).first()[0]
    # Each cut is the highest id of its block.
    starts = sorted({-float(cut) for cut in cuts or [0]})
    last = len(starts) - 1
    placed = docs.select(
        "doc_id",
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(-F.col("doc_id").cast("double"), F.lit(float("inf"))).alias("place"),
    )
    if last:
        splits = [float("-inf"), *starts[1:], float("inf")]
        placed = Bucketizer(splits=splits, inputCol="place", outputCol="block").transform(placed)
    else:
        placed = placed.withColumn("block", F.lit(0))
    first = F.lit([-float(cut) for cut in sorted(set(cuts or [0]), reverse=True)])
    heads = F.array_contains(first, F.col("place"))
    own = F.struct(F.col("block").cast("int").alias("block"), F.lit(False).alias("guest"))
    before = F.when(F.col("block") == 0, last).otherwise(F.col("block") - 1).cast("int")
    guest = F.struct(before.alias("block"), F.lit(True).alias("guest"))
    return (
        placed.withColumn("at", F.explode(F.when(heads, F.array(own, guest)).otherwise(F.array(own))))
        .select("at.block", "at.guest", "doc_id", "text")
        .repartitionById(partitions, F.col("block") % partitions)
        .sortWithinPartitions("block", "guest", F.desc_nulls_last("doc_id"), "text")
    )


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = None
    for rows, data, ends in text_blocks(batches):
        out: dict[str, list] = {name: [] for name in _MEASURES}
        columns = (rows.column(i).to_pylist() for i in range(4))
        for block, guest, doc_id, text in zip(*columns):
            if guest and (held is None or held[0] != block):
                continue
            codes = digest(text.encode())
            if held is not None:
                _, before_id, before, before_codes = held
                n = len(before)
                edited = (before[: n - n // 2] + text[: n // 2]).encode()
                edited_codes = digest(edited)
                for name, value in zip(
                    _MEASURES,
                    (
                        before_id,
                        n,
                        hashlib.sha256(edited).hexdigest(),
                        to_hex(before_codes),
                        to_hex(edited_codes),
                        likeness(before_codes, edited_codes),
                        likeness(before_codes, codes),
                    ),
                ):
                    out[name].append(value)
            held = None if guest else (block, doc_id, text, codes)
        yield pa.RecordBatch.from_pydict(out, pa.schema(list(_MEASURES.items())))


_MEASURES = {
    "doc_id": pa.int64(),
    "n_chars": pa.int64(),
    "edited_sha256": pa.string(),
    "fingerprint": pa.string(),
    "edited_fingerprint": pa.string(),
    "near_edited": pa.float64(),
    "near_next": pa.float64(),
}


def edit_likeness(docs: DataFrame, partitions: int) -> DataFrame:
    """How well fingerprints see a half-rewritten text, for every document.

    Documents stand in order of falling ``doc_id`` (NULLs last, equal ids by
    text), in a ring.  A document's edited text has its last half (rounded
    down, in code points) replaced by as much of the next document's start.
    ``near_edited`` is its likeness to that text, ``near_next`` to the next
    document.  A NULL text counts as empty; an empty table gives no rows.
    """
    return _in_blocks(docs, partitions).mapInArrow(
        _measure,
        "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string,"
        " edited_fingerprint string, near_edited double, near_next double",
    )
