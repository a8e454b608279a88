"""Trends over time per spending category.

Windows here are partitioned by category over already aggregated days or
months, so a window partition holds one row per day or month of one
category, bounded by the length of the calendar, not by the ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.reports import conditional_sums


def _value_sums(typed: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Sum of values per ``keys`` over lines with a category, a date and a
    value; groups without such a line are left out."""
    dated = F.col("domain").isNotNull() & F.col("txn_date").isNotNull() & F.col("value").isNotNull()
    return conditional_sums(typed, keys, dated, {name: "value"})


def monthly_growth(typed: DataFrame) -> DataFrame:
    """Month-over-month growth of each category's total value.

    The previous month is the calendar month just before; when that month
    has no row, the previous total is NULL rather than an older month's.
    """
    months = _value_sums(typed, ["domain", "year", "month"], "total_value")
    idx = F.col("year") * 12 + F.col("month")
    w = Window.partitionBy("domain").orderBy(idx)
    prev_idx = F.lag(idx).over(w)
    prev_val = F.lag("total_value").over(w)
    prev = F.when(prev_idx == idx - 1, prev_val)
    out = months.withColumn("prev_total_value", prev)
    growth = F.try_divide(
        (F.col("total_value") - F.col("prev_total_value")).cast("double"),
        F.col("prev_total_value").cast("double"),
    )
    return out.select(
        "domain",
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        "total_value",
        "prev_total_value",
        growth.alias("growth"),
    )


def rolling_value(typed: DataFrame, days: int = 7) -> DataFrame:
    """Per category and day: the day's value and the sum over the ``days``
    calendar days ending on it (days without lines add nothing)."""
    daily = _value_sums(typed, ["domain", "txn_date"], "day_value")
    w = (
        Window.partitionBy("domain")
        .orderBy(F.unix_date("txn_date"))
        .rangeBetween(-(days - 1), 0)
    )
    return daily.select(
        "domain", "txn_date", "day_value", F.sum("day_value").over(w).alias("value_7day")
    )


def value_trend(typed: DataFrame) -> DataFrame:
    """Least-squares slope of each category's daily total value against
    the date in days, with the number of days and the mean daily total."""
    daily = _value_sums(typed, ["domain", "txn_date"], "y")
    x = F.unix_date("txn_date").cast("double")
    y = F.col("y").cast("double")
    return daily.groupBy("domain").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg(y).alias("mean_daily_value"),
        F.regr_slope(y, x).alias("slope_per_day"),
    )
