"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import stored


def _fold(edges: DataFrame, node: str) -> DataFrame:
    """Each edge with the smallest id next to its ``node`` end."""
    lowest = edges.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("least"))
    return edges.join(lowest, F.col(node) == F.col("of"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest id reachable) for every node
    that is not the smallest of its component.

    ``edges`` has two id columns.  Each round ties a node's larger neighbours,
    then its smaller ones, to the smallest id in sight; the edges turn into
    stars in a number of rounds that grows with the logarithm of the graph.
    Every round's edges are written out, so a lost executor repeats one round
    at most.  Loops, repeated edges and NULL ends are ignored.
    """
    first, second = edges.columns
    now = stored(
        edges.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
        .where(F.col(first).isNotNull() & F.col(second).isNotNull() & (F.col("a") != F.col("b")))
        .distinct(),
        "edges",
    )
    state = None
    while True:
        sums = now.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if tuple(sums) == state or not sums[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = tuple(sums)
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = (
            _fold(both, "a")
            .where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
            .distinct()
        )
        smaller = _fold(larger, "a").select(
            F.explode(
                F.array(
                    F.struct("a", F.col("least").alias("b")),
                    F.struct(F.col("b").alias("a"), F.col("least").alias("b")),
                )
            ).alias("edge")
        )
        now = stored(smaller.select("edge.a", "edge.b").where("a != b").distinct(), "edges")
