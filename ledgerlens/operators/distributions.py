"""Distribution summaries: box plots, kernel densities, sketches.

Exact quantiles and densities are computed from a histogram of (group,
value, weight) rows made by a partial aggregate, so repeated values are
collapsed in every task before anything moves, and a group holding a large
share of the rows is spread over many tasks by its values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import stored

# Quartile positions of a box plot.
QUARTILES = [0.25, 0.5, 0.75]

# Beyond this many bandwidths a Gaussian kernel term exp(-z^2/2) is below
# the smallest double (exp(-745)), so leaving such terms out changes no sum.
KERNEL_REACH = 40.0


def _histogram(df: DataFrame, by: str, col: str) -> DataFrame:
    """(group, value, weight) rows for non-NULL groups and values.

    The NULL test is an aggregate over each group rather than a filter, so
    an expensive parse behind ``col`` is not repeated by a pushed-down
    filter.
    """
    present = F.col(by).isNotNull() & F.col(col).isNotNull()
    hist = df.groupBy(by, col).agg(
        F.count(F.lit(1)).alias("_w"), F.count_if(present).alias("_ok")
    )
    return hist.where(F.col("_ok") > 0).drop("_ok")


def box_fences(df: DataFrame, by: str, col: str, hist: DataFrame | None = None) -> DataFrame:
    """Per group: n, interpolated quartiles (Hyndman-Fan definition 7) and
    the fences 1.5 IQR beyond the box.

    ``percentile`` with a frequency runs over the histogram, so a group's
    aggregation buffer holds one entry per distinct value, not per row.
    That suits measures with a bounded set of values, such as transaction
    counts; for a measure whose values are nearly all distinct, use
    :func:`approx_quartiles`, whose sketch has a fixed size per group.
    """
    h = hist if hist is not None else _histogram(df, by, col)
    q = h.groupBy(by).agg(
        F.sum("_w").alias("n"),
        F.percentile(F.col(col), QUARTILES, F.col("_w")).alias("_q"),
    )
    q1, med, q3 = (F.col("_q")[i] for i in range(3))
    iqr = q3 - q1
    return q.select(
        by,
        "n",
        q1.alias("q1"),
        med.alias("median"),
        q3.alias("q3"),
        (q1 - F.lit(1.5) * iqr).alias("lower_fence"),
        (q3 + F.lit(1.5) * iqr).alias("upper_fence"),
    )


def box_stats(df: DataFrame, by: str, col: str) -> DataFrame:
    """Box-plot statistics per group: n, quartiles, whiskers, outliers.

    The lower whisker is the smallest value at or above the lower fence,
    but not above q1; the upper whisker the largest value at or below the
    upper fence, but not below q3.  ``outliers`` counts values strictly
    outside the fences.  Rows with a NULL group or value are left out.
    """
    hist = _histogram(df, by, col)
    fences = box_fences(df, by, col, hist)
    v = F.col(col)
    inside = v.between(F.col("lower_fence"), F.col("upper_fence"))
    joined = hist.join(fences, by)
    per = joined.groupBy(by).agg(
        F.first("n").alias("n"),
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(v >= F.col("lower_fence"), v)).alias("_lw"),
        F.max(F.when(v <= F.col("upper_fence"), v)).alias("_uw"),
        F.coalesce(F.sum(F.when(~inside, F.col("_w"))), F.lit(0)).alias("outliers"),
    )
    return per.select(
        by,
        F.col("n").cast("bigint").alias("n"),
        "q1",
        "median",
        "q3",
        F.least(F.col("_lw").cast("double"), F.col("q1")).alias("lower_whisker"),
        F.greatest(F.col("_uw").cast("double"), F.col("q3")).alias("upper_whisker"),
        F.col("outliers").cast("bigint").alias("outliers"),
    )


def box_outliers(
    df: DataFrame, by: str, col: str, keep: Sequence[str] = ()
) -> DataFrame:
    """The rows whose value lies strictly outside their group's fences.

    The fence table has one row per group and is written first, so Spark
    knows its size; while that is under the broadcast threshold, the rows are
    filtered where they are read.
    """
    fences = stored(box_fences(df, by, col).select(by, "lower_fence", "upper_fence"), "fences")
    v = F.col(col)
    # The join drops NULL groups and the comparisons drop NULL values.
    out = df.join(fences, by).where(
        (v < F.col("lower_fence")) | (v > F.col("upper_fence"))
    )
    return out.select(*list(keep), by, col, "lower_fence", "upper_fence")


def violin_density(
    df: DataFrame, by: str, col: str, grid: int = 100, cut: float = 2.0
) -> DataFrame:
    """Gaussian kernel density of ``col`` per group on an even grid.

    Bandwidth ``h = s * n^(-1/5)`` (Scott's rule, sample deviation ``s``),
    grid from ``min - cut*h`` to ``max + cut*h`` in ``grid`` points, and
    ``density(g) = sum(exp(-((g - x)/h)^2 / 2)) / (n h sqrt(2 pi))``.
    ``scaled_density`` divides by the group's largest density, so every
    violin has the same width.  Groups with fewer than two values or no
    spread give no rows.

    Each distinct value visits only the grid points within
    ``KERNEL_REACH`` bandwidths; the terms it skips are exactly zero in
    double precision.  The rows are read once, into a histogram from which
    everything else is computed.
    """
    hist = stored(_histogram(df.select(by, F.col(col).cast("double").alias("_x")), by, "_x"), "histogram")
    means = (
        hist.groupBy(by)
        .agg(
            F.sum("_w").alias("_n"),
            (F.sum(F.col("_w") * F.col("_x")) / F.sum("_w")).alias("_mean"),
            F.min("_x").alias("_min"),
            F.max("_x").alias("_max"),
        )
        .where("_min < _max")
    )
    off = F.col("_x") - F.col("_mean")
    stats = hist.join(means, by).groupBy(by, "_n", "_min", "_max").agg(
        F.sqrt(F.sum(F.col("_w") * off * off) / (F.col("_n") - 1)).alias("_s")
    )
    h = F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2))
    stats = stats.withColumn("_h", h)
    stats = stats.withColumns(
        {
            "_lo": F.col("_min") - F.lit(cut) * F.col("_h"),
            "_hi": F.col("_max") + F.lit(cut) * F.col("_h"),
        }
    ).withColumn("_step", (F.col("_hi") - F.col("_lo")) / F.lit(float(grid - 1)))
    stats = stored(stats, "spreads")

    reach = F.lit(KERNEL_REACH) * F.col("_h")
    first = F.greatest(F.ceil((F.col("_x") - reach - F.col("_lo")) / F.col("_step")), F.lit(0))
    last = F.least(F.floor((F.col("_x") + reach - F.col("_lo")) / F.col("_step")), F.lit(grid - 1))
    touched = F.when(
        first <= last, F.sequence(first.cast("int"), last.cast("int"))
    ).otherwise(F.array().cast("array<int>"))
    pts = hist.join(stats, by).select(
        by, "_x", "_w", "_lo", "_hi", "_h", F.explode(touched).alias("grid_index")
    )
    g = F.col("_lo") + F.col("grid_index") * (F.col("_hi") - F.col("_lo")) / F.lit(float(grid - 1))
    z = (g - F.col("_x")) / F.col("_h")
    sums = pts.groupBy(by, "grid_index").agg(
        F.sum(F.col("_w") * F.exp(F.lit(-0.5) * z * z)).alias("_k")
    )

    full = stats.select(
        by, "_n", "_h", "_lo", "_hi", F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("grid_index")
    )
    norm = F.col("_n").cast("double") * F.col("_h") * F.lit(math.sqrt(2.0 * math.pi))
    dens = full.join(sums, [by, "grid_index"], "left").select(
        by,
        F.col("grid_index").cast("int").alias("grid_index"),
        g.alias("grid_value"),
        (F.coalesce(F.col("_k"), F.lit(0.0)) / norm).alias("density"),
    )
    peak = F.max("density").over(Window.partitionBy(by))
    return dens.withColumn("scaled_density", F.col("density") / peak)


def approx_quartiles(df: DataFrame, by: str, col: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles per group from a mergeable quantile sketch.

    Each returned value is one of the group's values, and its rank is
    within about ``n / accuracy`` of the exact rank.
    """
    q = (
        df.where(F.col(by).isNotNull())
        .groupBy(by)
        .agg(
            F.count(col).alias("n"),
            F.percentile_approx(col, QUARTILES, accuracy).alias("_q"),
        )
        .where(F.col("n") > 0)
    )
    return q.select(
        by, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")
    )


def approx_distinct(df: DataFrame, by: str, col: str, rsd: float = 0.02) -> DataFrame:
    """Per group: exact row count and a HyperLogLog++ estimate of the
    distinct non-NULL values of ``col``."""
    return df.groupBy(by).agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct(col, rsd).alias("approx_days"),
    )
