"""Forecast of daily transaction volume per city and category.

Each series is the daily sum of transaction counts of one directory city
and one known category.  The model is a least-squares linear trend over the
date plus a mean day-of-week effect of the trend's residuals:

    forecast(d) = max(0, intercept + slope * d + weekday_effect[weekday(d)])

Days without lines count as 0 transactions.

The slope of a short series is pulled toward zero, so a few early points are
not extrapolated.

All fitting is done with grouped aggregates (``regr_slope``,
``avg``), so every series is fitted in parallel and no
series is gathered in one place.  The last ``settle_days`` days of the
ledger are left out of the fit, because late lines of those days are still
arriving.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


SERIES = ["city_id", "city", "clean_domain"]


def daily_series(lines: DataFrame) -> DataFrame:
    """Daily transaction totals per series from lines that carry
    ``city_id``, ``city``, ``clean_domain``, ``txn_date`` and
    ``txn_count``."""
    kept = lines.where(
        F.col("city_id").isNotNull()
        & F.col("clean_domain").isNotNull()
        & F.col("txn_date").isNotNull()
        & F.col("txn_count").isNotNull()
    )
    return kept.groupBy(*SERIES, "txn_date").agg(F.sum("txn_count").alias("y"))


def fit_and_forecast(
    daily: DataFrame,
    horizon: int = 28,
    settle_days: int = 7,
    trend_days: int = 28,
    fit_days: int | None = None,
    last: Column | None = None,
) -> DataFrame:
    """Fit every series and forecast the ``horizon`` days after ``last``, by
    default the last date of the data.

    A series runs from its first day (or, with ``fit_days``, from that many
    days before the cutoff) to the cutoff, with 0 on days without lines.
    The error of a fitted slope falls with the cube of the number of days, so
    the slope of a series of ``n`` days is multiplied by
    ``n^3 / (n^3 + trend_days^3)``.
    """
    if last is None:
        last = daily.agg(F.max("txn_date")).scalar()
    cutoff = F.date_sub(last, settle_days)
    recent = F.lit(True) if fit_days is None else F.col("txn_date") > F.date_sub(cutoff, fit_days)
    spans = (
        daily.withColumn("_last", last)
        .where((F.col("txn_date") <= cutoff) & recent)
        .groupBy(*SERIES)
        .agg(F.min("txn_date").alias("_first"), F.first("_last").alias("_last"))
    )
    spine = spans.select(
        *SERIES,
        "_last",
        F.explode(F.sequence(F.col("_first"), F.date_sub(F.col("_last"), settle_days))).alias(
            "txn_date"
        ),
    )
    fit_rows = spine.join(daily, [*SERIES, "txn_date"], "left").withColumn(
        "y", F.coalesce(F.col("y"), F.lit(0))
    )
    t = F.unix_date("txn_date").cast("double")
    y = F.col("y").cast("double")
    stats = fit_rows.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("history_days"),
        F.regr_slope(y, t).alias("_slope"),
        F.avg(t).alias("_middle"),
        F.avg(y).alias("_mean"),
        F.first("_last").alias("_last"),
    )
    cube = F.pow(F.col("history_days").cast("double"), F.lit(3.0))
    slope = F.coalesce(F.col("_slope"), F.lit(0.0)) * cube / (cube + float(trend_days) ** 3)
    trend = stats.withColumn("_b", slope).select(
        *SERIES,
        "history_days",
        "_last",
        "_b",
        (F.col("_mean") - F.col("_b") * F.col("_middle")).alias("_a"),
    )
    resid = fit_rows.join(trend.select(*SERIES, "_a", "_b"), SERIES).select(
        *SERIES,
        F.dayofweek("txn_date").alias("_dow"),
        (y - (F.col("_a") + F.col("_b") * t)).alias("_r"),
    )
    weekday = resid.groupBy(*SERIES, "_dow").agg(F.avg("_r").alias("_s"))
    days = trend.select(
        *SERIES,
        "history_days",
        "_a",
        "_b",
        F.explode(
            F.sequence(F.date_add(F.col("_last"), 1), F.date_add(F.col("_last"), horizon))
        ).alias("forecast_date"),
    ).withColumn("_dow", F.dayofweek("forecast_date"))
    joined = days.join(weekday, [*SERIES, "_dow"], "left")
    level = (
        F.col("_a")
        + F.col("_b") * F.unix_date("forecast_date").cast("double")
        + F.coalesce(F.col("_s"), F.lit(0.0))
    )
    return joined.select(
        *SERIES,
        "forecast_date",
        F.greatest(level, F.lit(0.0)).alias("forecast_transactions"),
        "history_days",
    )


def backtest(
    daily: DataFrame,
    horizon: int = 28,
    settle_days: int = 7,
    trend_days: int = 28,
    fit_days: int | None = None,
) -> DataFrame:
    """Held-out accuracy of :func:`fit_and_forecast` per series.

    The last ``settle_days`` days are left out as still incomplete; the
    ``horizon`` days before them are held out.  The model is fitted on the
    days before the held-out ones and its forecasts are compared with the
    actual daily totals (0 on days without lines).  ``mae`` is the mean
    absolute error of the model, ``baseline_mae`` that of the series' mean
    over the fitting days, the simplest alternative.
    """
    last = daily.agg(F.max("txn_date")).scalar()
    fit_end = F.date_sub(last, settle_days + horizon)
    held_end = F.date_sub(last, settle_days)
    train = daily.where(F.col("txn_date") <= fit_end)
    forecast = fit_and_forecast(train, horizon, 0, trend_days, fit_days, fit_end)
    actual = daily.where((F.col("txn_date") > fit_end) & (F.col("txn_date") <= held_end))
    compared = forecast.join(
        actual.withColumnRenamed("txn_date", "forecast_date"), [*SERIES, "forecast_date"], "left"
    ).withColumn("_y", F.coalesce(F.col("y"), F.lit(0)).cast("double"))
    level = train.groupBy(*SERIES).agg(
        F.sum("y").alias("_sum"), F.min("txn_date").alias("_first")
    )
    days_fitted = F.datediff(fit_end, F.col("_first")) + 1
    mean_level = level.select(*SERIES, (F.col("_sum") / days_fitted).alias("_mean"))
    scored = compared.join(mean_level, SERIES)
    return scored.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg(F.abs(F.col("forecast_transactions") - F.col("_y"))).alias("mae"),
        F.avg(F.abs(F.col("_mean") - F.col("_y"))).alias("baseline_mae"),
    )
