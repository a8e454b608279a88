"""Sorting, previews, bounded subsets and positions.

A global sort is a range-partitioned shuffle followed by a sort within each
partition, so it never gathers a report in one task.  A ``limit`` directly
after a sort is planned as a distributed top-k.  Positions over a whole
report are numbered from per-partition counts, not by a window without a
partition key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import materialize

# Bits of monotonically_increasing_id() that hold the row index inside a
# partition; the partition index sits above them.
_ROW_BITS = 33


def _as_cols(by: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in by]


def sort_report(
    df: DataFrame,
    by: Sequence[str],
    ascending: bool = True,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Sort on ``by`` in one direction, then on ``tie_break`` ascending.

    NULLs come first when ascending and last when descending.
    """
    keys = [
        F.col(c).asc_nulls_first() if ascending else F.col(c).desc_nulls_last()
        for c in by
    ]
    keys += [F.col(c).asc_nulls_first() for c in tie_break]
    return df.orderBy(*keys)


def preview_top_n(
    report: DataFrame, order: Sequence[Column], n: int = 20, position: str = "position"
) -> DataFrame:
    """The first ``n`` rows of a report in ``order``, numbered from 1.

    ``orderBy(...).limit(n)`` runs as a top-k in every task, so at most
    ``n`` rows per task move; the numbering then runs over those ``n`` rows.
    """
    top = report.orderBy(*order).limit(n)
    return top.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))


def bounded_subset(
    df: DataFrame, n: int, order: Sequence[str | Column] | None = None
) -> DataFrame:
    """A repeatable subset of at most ``n`` rows: the first ``n`` in
    ``order`` (all columns when not given)."""
    keys = _as_cols(order) if order is not None else [F.col(c) for c in df.columns]
    return df.orderBy(*keys).limit(n)


def number_rows(
    df: DataFrame, order: Sequence[Column], position: str = "position"
) -> DataFrame:
    """Number all rows from 1 in ``order``, which must be a total order.

    The sorted rows are tagged with ``monotonically_increasing_id`` and
    written to the checkpoint folder, so the tags cannot change between the
    two reads that follow.  One read counts rows per partition (one row per
    partition, broadcast as running offsets); the other adds each row's
    offset to its index inside its partition.  No task ever holds more than
    its own partition.
    """
    tagged = df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id())
    stable = materialize(tagged)
    part = F.shiftright("_row_id", _ROW_BITS)
    counts = stable.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition of the sorted report: a bounded side.
    offsets = counts.select(
        "_part",
        (
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
        ).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    inside = F.col("_row_id") - F.shiftleft(F.col("_part"), _ROW_BITS)
    numbered = stable.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    cols = [c for c in df.columns]
    return numbered.select(
        (F.col("_offset") + inside + 1).cast("int").alias(position), *cols
    )


def rank_by_measure(
    report: DataFrame,
    key: str,
    measure: str,
    ascending: bool = True,
    position: str = "position",
) -> DataFrame:
    """Order a report by a measure (NULLs first when ascending), ties by the
    key ascending, and number the rows from 1."""
    m = F.col(measure).asc_nulls_first() if ascending else F.col(measure).desc_nulls_last()
    out = number_rows(report, [m, F.col(key).asc_nulls_first()], position)
    return out.select(position, *report.columns)
