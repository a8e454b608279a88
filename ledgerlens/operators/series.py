"""Tables behind the ledger charts: series, matrices and scaled sizes.

Whole-report scalars (a maximum, a minimum) are scalar subqueries: Spark
computes each once and inlines the value, so no window or join runs over
all rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.ordering import number_rows


def slice_report(
    df: DataFrame, start: str, end: str, domains: Sequence[str], date_col: str = "txn_date"
) -> DataFrame:
    """Keep an inclusive date range and chosen categories, matched exactly.

    Applied to the typed ledger before aggregation, the filter on the group
    keys is pushed below the aggregate and into the scan.
    """
    d = F.col(date_col)
    return df.where(
        d.between(F.lit(start).cast("date"), F.lit(end).cast("date"))
        & F.col("domain").isin(list(domains))
    )


def series_mean(
    df: DataFrame, x: str, y: str, hue: str | None = None, mean: str = "mean", n: str = "n"
) -> DataFrame:
    """Mean and count of ``y`` per ``x`` and optional series ``hue``; rows
    with a NULL key or measure are left out."""
    keys = [x] + ([hue] if hue else [])
    present = F.col(y).isNotNull()
    for k in keys:
        present = present & F.col(k).isNotNull()
    # The condition sits inside the aggregate so that parsed columns are
    # not parsed again by a pushed-down filter.
    out = df.groupBy(*keys).agg(
        F.avg(F.when(present, F.col(y))).alias(mean), F.count_if(present).alias(n)
    )
    return out.where(F.col(n) > 0)


def grouped_matrix(
    df: DataFrame, x: str, hue: str, y: str, levels: Mapping[str, str]
) -> DataFrame:
    """One row per ``x``, one column per chosen series: the mean of ``y``.

    ``levels`` maps each series value to its output column name.  Only rows
    of a chosen series with a non-NULL ``y`` take part; a cell without data
    is NULL.
    """
    kept = df.where(F.col(hue).isin(list(levels)) & F.col(y).isNotNull())
    wide = kept.groupBy(x).pivot(hue, list(levels)).agg(F.avg(y))
    return wide.select(x, *[F.col(f"`{lv}`").alias(name) for lv, name in levels.items()])


def scale_to_max(
    df: DataFrame, col: str, scale: float = 1000.0, out: str = "scaled"
) -> DataFrame:
    """Append ``col / max(col) * scale`` as ``out``; NULL when the value is
    NULL or the maximum is NULL or 0."""
    top = df.agg(F.max(col)).scalar()
    scaled = F.try_divide(F.col(col).cast("double"), top.cast("double")) * F.lit(float(scale))
    return df.select(*df.columns, scaled.alias(out))


def bubble_sizes(
    df: DataFrame, col: str, sizes: tuple[float, float] = (100.0, 1000.0), out: str = "size"
) -> DataFrame:
    """Map ``col`` linearly onto ``sizes`` as ``out``; the lower size when
    all values are equal, NULL when the value is NULL."""
    small, large = float(sizes[0]), float(sizes[1])
    v = F.col(col)
    lo, hi = df.agg(F.min(col)).scalar(), df.agg(F.max(col)).scalar()
    mapped = F.when(v.isNull(), F.lit(None).cast("double")).when(
        hi == lo, F.lit(small)
    ).otherwise(F.lit(small) + F.lit(large - small) * (v - lo) / (hi - lo))
    return df.select(*df.columns, mapped.alias(out))


def dual_measure_series(
    report: DataFrame,
    key: str,
    measures: Sequence[str],
    order: Sequence[Column],
    position: str = "position",
) -> DataFrame:
    """Several measures of a report on one category axis, in report order:
    one row per key and measure, with the key's position from 1."""
    numbered = number_rows(report, order, position)
    long = numbered.unpivot(
        [key, position], list(measures), variableColumnName="measure", valueColumnName="amount"
    )
    return long.select(key, position, "measure", "amount")
