"""Shuffling a corpus into shards, in two passes.

The first pass scatters documents by seeded hashes: one hash per shard decides
the shard (the highest wins, so a new shard takes documents only into itself),
another a bucket of the shard that fits in a task's memory.  The second pass
gives each bucket one task, which shuffles it as a whole (Spark's ``shuffle``
is a Fisher-Yates shuffle).  A shard is its buckets one after another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bytes of text in a bucket, on average.
BUCKET_BYTES = 16 << 20


def shard_of(key: Column, shards: int, seed: int = 0) -> Column:
    """The shard of a key: the one whose hash with the key is highest."""
    draws = [
        F.struct(F.xxhash64(F.lit(seed), F.lit(s), key).alias("draw"), F.lit(s).alias("shard"))
        for s in range(shards)
    ]
    return F.greatest(*draws)["shard"] if shards > 1 else F.lit(0)


def shuffle_into_shards(
    docs: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """The documents, all columns, with ``shard`` and ``slot`` (from 0 without
    gaps in each shard).

    ``doc_id`` alone decides the shard; documents without an id share one.
    Within a shard documents are spread by id and text, so only rows equal in
    both are bound to one bucket.  The same table, seed and bucket size give
    the same order again.  Input columns named ``shard`` or ``slot`` give way
    to the new ones; the columns must be of types that can be sorted.
    """
    docs = docs.drop("shard", "slot")
    size = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).first()[0] or 0
    buckets = -(-size // (bucket_bytes * shards)) or 1
    place = shard_of(docs["doc_id"], shards, seed) * buckets + F.pmod(
        F.xxhash64(F.lit(seed), F.lit("bucket"), docs["doc_id"], docs["text"]), F.lit(buckets)
    ).cast("int")
    # One row for each bucket, so a few bytes for each BUCKET_BYTES of text.
    sizes = docs.select(place.alias("place")).groupBy("place").agg(F.count("*").alias("rows"))
    before = Window.partitionBy((F.col("place") / buckets).cast("int")).orderBy("place")
    starts = sizes.select(
        "place",
        F.coalesce(
            F.sum("rows").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("start"),
    )
    shuffled = (
        docs.select(F.struct("*").alias("record"), place.alias("place"))
        .repartitionById(shards * buckets, "place")
        .groupBy("place")
        .agg(F.sort_array(F.collect_list("record")).alias("records"))
        .join(F.broadcast(starts), "place")
        .select("place", "start", F.posexplode(F.shuffle("records", seed)).alias("at", "record"))
    )
    return shuffled.select(
        "record.*",
        (F.col("place") / buckets).cast("int").alias("shard"),
        (F.col("start") + F.col("at")).cast("bigint").alias("slot"),
    )
