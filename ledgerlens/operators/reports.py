"""Grouped reports over the typed ledger.

Each report is one ``groupBy``/``agg`` that Spark plans as a partial
aggregate before the shuffle and a final aggregate after it, so a city that
holds a large share of the lines adds only one partial row per task to the
exchange.  Labels are grouped exactly as written; a NULL label forms its own
group and aggregates skip NULL inputs, so a group with no values has a NULL
sum and mean and a count of 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import materialize



def _asc(c: str) -> Column:
    return F.col(c).asc_nulls_first()


def _desc(c: str) -> Column:
    return F.col(c).desc_nulls_last()


def conditional_sums(
    df: DataFrame, keys: list[str], cond: Column, sums: dict[str, str]
) -> DataFrame:
    """Sums per ``keys`` over the rows meeting ``cond``; groups without
    such a row are left out.

    Equal to filtering first and then grouping, but the condition is
    evaluated inside the aggregate: a filter on parsed columns would be
    pushed below the parsing projection and parse every line twice.
    """
    agg = df.groupBy(*keys).agg(
        *[F.sum(F.when(cond, F.col(src))).alias(out) for out, src in sums.items()],
        F.count_if(cond).alias("_n"),
    )
    return agg.where(F.col("_n") > 0).drop("_n")


# --- The seven published reports -------------------------------------------


def location_totals(typed: DataFrame) -> DataFrame:
    """Per city: total transactions, total value and the number of bundles
    with a count, largest total value first.

    ``number_of_transactions`` counts lines with a non-NULL count; it is a
    count of bundles, not a sum of transactions.
    """
    return (
        typed.groupBy("location")
        .agg(
            F.sum("txn_count").alias("total_transactions"),
            F.sum("value").alias("total_value"),
            F.count("txn_count").alias("number_of_transactions"),
        )
        .orderBy(_desc("total_value"), _asc("location"))
    )


def location_domain_totals(typed: DataFrame) -> DataFrame:
    """Total value per city and category, sorted by city descending and then
    by total value descending, as the published report lists them."""
    return (
        typed.groupBy("location", "domain")
        .agg(F.sum("value").alias("total_value"))
        .orderBy(_desc("location"), _desc("total_value"), _asc("domain"))
    )


def domain_totals(typed: DataFrame) -> DataFrame:
    """Per category: total value and bundles with a count, by value."""
    return (
        typed.groupBy("domain")
        .agg(
            F.sum("value").alias("total_value"),
            F.count("txn_count").alias("number_of_transactions"),
        )
        .orderBy(_desc("total_value"), _asc("domain"))
    )


def daily_domain_avg_value(typed: DataFrame) -> DataFrame:
    """Mean bundle value per business day and category.

    The mean is taken per line, not as value over transaction count, and
    covers every date in the ledger.
    """
    return (
        typed.groupBy("txn_date", "domain")
        .agg(F.avg("value").alias("avg_transaction_value"))
        .orderBy(_asc("txn_date"), _asc("domain"))
    )


def location_avg_value(typed: DataFrame) -> DataFrame:
    """Mean bundle value per city over the whole period."""
    return (
        typed.groupBy("location")
        .agg(F.avg("value").alias("avg_transaction_value"))
        .orderBy(_asc("location"))
    )


def domain_priority(typed: DataFrame) -> DataFrame:
    """Categories by activity: total transactions and total value per
    category, most transactions first."""
    return (
        typed.groupBy("domain")
        .agg(
            F.sum("txn_count").alias("total_transactions"),
            F.sum("value").alias("total_value"),
        )
        .orderBy(_desc("total_transactions"), _asc("domain"))
    )


def location_avg_count(typed: DataFrame) -> DataFrame:
    """Mean number of transactions per bundle for every city."""
    return (
        typed.groupBy("location")
        .agg(F.avg("txn_count").alias("avg_transaction_count"))
        .orderBy(_asc("location"))
    )


# --- Further views of the same facts ---------------------------------------


def daily_totals(typed: DataFrame) -> DataFrame:
    """Total value, total transactions and lines per business day."""
    return (
        typed.groupBy("txn_date")
        .agg(
            F.sum("value").alias("total_value"),
            F.sum("txn_count").alias("total_transactions"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def monthly_totals(typed: DataFrame, by: str) -> DataFrame:
    """Totals per calendar year, month and one label column."""
    return (
        typed.groupBy("year", "month", by)
        .agg(
            F.sum("value").alias("total_value"),
            F.sum("txn_count").alias("total_transactions"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def monthly_domain_totals(typed: DataFrame) -> DataFrame:
    """Totals per calendar year, month and category as written."""
    return monthly_totals(typed, "domain")


def location_monthly_totals(typed: DataFrame) -> DataFrame:
    """Totals per calendar year, month and city as written."""
    return monthly_totals(typed, "location")


def domain_avg_ticket(typed: DataFrame) -> DataFrame:
    """Average amount per card transaction in each category.

    Only lines with both a value and a count take part, so the ratio is
    weighted by transactions, unlike the per-line mean.
    """
    both = F.col("value").isNotNull() & F.col("txn_count").isNotNull()
    agg = typed.groupBy("domain").agg(
        F.sum(F.when(both, F.col("value"))).alias("total_value"),
        F.sum(F.when(both, F.col("txn_count"))).alias("total_transactions"),
    )
    return agg.withColumn(
        "avg_ticket",
        F.try_divide(F.col("total_value"), F.col("total_transactions").cast("double")),
    )


def location_volume_share(typed: DataFrame) -> DataFrame:
    """Each city's share of all transactions in the ledger.

    The grand total is a scalar subquery over the per-city totals: Spark
    computes it once and inlines the value, so no window or join runs over
    all rows.
    """
    per = typed.groupBy("location").agg(F.sum("txn_count").alias("total_transactions"))
    grand = per.agg(F.sum("total_transactions")).scalar()
    return per.select(
        "location",
        "total_transactions",
        F.try_divide(F.col("total_transactions").cast("double"), grand.cast("double")).alias(
            "share"
        ),
    )


def domain_share_by_location(typed: DataFrame) -> DataFrame:
    """Each category's share of its city's total value.

    The window is partitioned by city over already aggregated (city,
    category) pairs, so each window partition holds one row per category.
    """
    pairs = typed.groupBy("location", "domain").agg(F.sum("value").alias("total_value"))
    city_total = F.sum("total_value").over(Window.partitionBy("location"))
    return pairs.select(
        "location",
        "domain",
        "total_value",
        F.try_divide(
            F.col("total_value").cast("double"), city_total.cast("double")
        ).alias("share_of_location"),
    )


def location_domain_rank(typed: DataFrame) -> DataFrame:
    """Rank of each category within its city by total value; equal totals
    share a rank and the next rank skips."""
    pairs = typed.groupBy("location", "domain").agg(F.sum("value").alias("total_value"))
    w = Window.partitionBy("location").orderBy(F.col("total_value").desc_nulls_last())
    return pairs.select(
        "location",
        "domain",
        "total_value",
        F.when(F.col("total_value").isNotNull(), F.rank().over(w))
        .cast("int")
        .alias("rank_in_location"),
    )


def top_locations_per_domain(typed: DataFrame, k: int = 3) -> DataFrame:
    """For each category, the ``k`` cities with the largest total value.

    The filter on ``row_number() <= k`` lets Spark insert a per-task group
    limit before the shuffle, so at most ``k`` rows per category and task
    reach the window.
    """
    pairs = conditional_sums(
        typed,
        ["domain", "location"],
        F.col("domain").isNotNull() & F.col("location").isNotNull() & F.col("value").isNotNull(),
        {"total_value": "value"},
    )
    w = Window.partitionBy("domain").orderBy(
        F.col("total_value").desc(), F.col("location").asc()
    )
    return (
        pairs.withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= k)
        .select("domain", "position", "location", "total_value")
    )


def location_avg_daily_transactions(typed: DataFrame) -> DataFrame:
    """Mean over active days of each day's summed transaction count."""
    days = conditional_sums(
        typed,
        ["location", "txn_date"],
        F.col("txn_date").isNotNull() & F.col("txn_count").isNotNull(),
        {"day_total": "txn_count"},
    )
    return (
        days.groupBy("location")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.sum("day_total").alias("total_transactions"),
        )
        .withColumn(
            "avg_daily_transactions",
            F.col("total_transactions") / F.col("days").cast("double"),
        )
    )


def report_totals_reconciliation(typed: DataFrame) -> DataFrame:
    """Grand totals of the four reports that carry totals, side by side.

    The reports are built from one shared (date, category, city) aggregate,
    written to the checkpoint folder, so the ledger is read once; equal
    totals show the reports are consistent before they are published.
    """
    reports = reports_from_grain(materialize(grain_totals(typed)), sort=False)

    def summed(name: str, has_txn: bool) -> DataFrame:
        txn = F.sum("total_transactions") if has_txn else F.lit(None).cast("bigint")
        return reports[name].agg(
            F.lit(name).alias("report"),
            F.sum("total_value").alias("total_value"),
            txn.alias("total_transactions"),
        )

    parts = [
        summed("location_totals", True),
        summed("location_domain_totals", False),
        summed("domain_totals", False),
        summed("domain_priority", True),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- The seven reports from one shared aggregate ---------------------------

GRAIN = ["txn_date", "domain", "location"]


def grain_totals(typed: DataFrame) -> DataFrame:
    """Sums and counts per (date, category, city), the finest grain any of
    the seven reports groups by.

    Every report's sums, counts and per-line means can be rebuilt exactly
    from these partial sums, so a run that publishes all seven reports
    reads the ledger once and then works on this much smaller table.
    """
    return typed.groupBy(*GRAIN).agg(
        F.sum("value").alias("sum_value"),
        F.count("value").alias("n_value"),
        F.sum("txn_count").alias("sum_count"),
        F.count("txn_count").alias("n_count"),
    )


def _mean(total: str, n: str) -> Column:
    return F.try_divide(F.sum(total).cast("double"), F.sum(n).cast("double"))


# Published order of each of the seven reports: (column, direction), NULLs
# first when ascending and last when descending.
REPORT_ORDER = {
    "location_totals": [("total_value", "desc"), ("location", "asc")],
    "location_domain_totals": [("location", "desc"), ("total_value", "desc"), ("domain", "asc")],
    "domain_totals": [("total_value", "desc"), ("domain", "asc")],
    "daily_domain_avg_value": [("txn_date", "asc"), ("domain", "asc")],
    "location_avg_value": [("location", "asc")],
    "domain_priority": [("total_transactions", "desc"), ("domain", "asc")],
    "location_avg_count": [("location", "asc")],
}


def report_order(name: str) -> list[Column]:
    """Sort keys of a published report."""
    return [_asc(c) if d == "asc" else _desc(c) for c, d in REPORT_ORDER[name]]


def reports_from_grain(grain: DataFrame, sort: bool = True) -> dict[str, DataFrame]:
    """The seven published reports, with their names and columns, computed
    from :func:`grain_totals`; in their published order unless ``sort`` is
    false."""
    def sums(keys: list[str], *aggs: Column) -> DataFrame:
        return grain.groupBy(*keys).agg(*aggs)

    total_txn = F.sum("sum_count").alias("total_transactions")
    total_value = F.sum("sum_value").alias("total_value")
    bundles = F.sum("n_count").cast("bigint").alias("number_of_transactions")
    out = {
        "location_totals": sums(["location"], total_txn, total_value, bundles),
        "location_domain_totals": sums(["location", "domain"], total_value),
        "domain_totals": sums(["domain"], total_value, bundles),
        "daily_domain_avg_value": sums(
            ["txn_date", "domain"], _mean("sum_value", "n_value").alias("avg_transaction_value")
        ),
        "location_avg_value": sums(
            ["location"], _mean("sum_value", "n_value").alias("avg_transaction_value")
        ),
        "domain_priority": sums(["domain"], total_txn, total_value),
        "location_avg_count": sums(
            ["location"], _mean("sum_count", "n_count").alias("avg_transaction_count")
        ),
    }
    if sort:
        out = {name: df.orderBy(*report_order(name)) for name, df in out.items()}
    return out
