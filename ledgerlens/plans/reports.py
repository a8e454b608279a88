"""Report jobs: read the ledger from a data folder, type it, report.

Every job takes a session and the folder holding the ledger tables and
returns a lazy DataFrame; nothing is collected.  Reports read only the
columns they use, and Spark prunes the typing of the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import ordering as O
from ledgerlens.operators import reports as R
from ledgerlens.operators import series as S
from ledgerlens.operators.typing import type_ledger
from ledgerlens.session import scratch_path, stored
from ledgerlens.sources.ledger import ledger_rows

# The slice charted as grouped bars: three days and two
# categories, matched exactly as written.
SLICE_START = "2022-01-01"
SLICE_END = "2022-01-03"
SLICE_DOMAINS = {"BROKERAGE": "brokerage", "HEALTHCARE": "healthcare"}


def typed_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ledger line, typed; one row per row of ``ledger_rows``."""
    return type_ledger(ledger_rows(spark, data_dir))


def location_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: total transactions, total value and bundles with a count."""
    return R.location_totals(typed_ledger(spark, data_dir))


def location_domain_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total value per city and category."""
    return R.location_domain_totals(typed_ledger(spark, data_dir))


def domain_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: total value and bundles with a count, by value."""
    return R.domain_totals(typed_ledger(spark, data_dir))


def daily_domain_avg_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean bundle value per business day and category."""
    return R.daily_domain_avg_value(typed_ledger(spark, data_dir))


def location_avg_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean bundle value per city over the whole period."""
    return R.location_avg_value(typed_ledger(spark, data_dir))


def domain_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories by activity: total transactions and value, most transactions first."""
    return R.domain_priority(typed_ledger(spark, data_dir))


def location_avg_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean transactions per bundle for every city."""
    return R.location_avg_count(typed_ledger(spark, data_dir))


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total value, transactions and lines per business day."""
    return R.daily_totals(typed_ledger(spark, data_dir))


def monthly_domain_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals per category."""
    return R.monthly_domain_totals(typed_ledger(spark, data_dir))


def location_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals per city."""
    return R.location_monthly_totals(typed_ledger(spark, data_dir))


def domain_avg_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average amount per card transaction in each category."""
    return R.domain_avg_ticket(typed_ledger(spark, data_dir))


def location_volume_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's share of all transactions."""
    return R.location_volume_share(typed_ledger(spark, data_dir))


def domain_share_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's share of its city's total value."""
    return R.domain_share_by_location(typed_ledger(spark, data_dir))


def location_domain_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of each category within its city by total value."""
    return R.location_domain_rank(typed_ledger(spark, data_dir))


def top_locations_per_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three cities with the largest total value in each category."""
    return R.top_locations_per_domain(typed_ledger(spark, data_dir), k=3)


def location_avg_daily_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean over active days of each city's daily transactions."""
    return R.location_avg_daily_transactions(typed_ledger(spark, data_dir))


def report_totals_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grand totals of the reports that carry totals, to check they agree."""
    return R.report_totals_reconciliation(typed_ledger(spark, data_dir))


def location_domain_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first twenty rows of the city-by-category report in its
    published order."""
    report = R.location_domain_totals(typed_ledger(spark, data_dir))
    order = [
        F.col("location").desc_nulls_last(),
        F.col("total_value").desc_nulls_last(),
        F.col("domain").asc_nulls_first(),
    ]
    top = O.preview_top_n(report, order, n=20)
    return top.select("position", "location", "domain", "total_value")


def day_domain_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean bundle value for the charted days and categories."""
    typed = typed_ledger(spark, data_dir)
    kept = S.slice_report(typed, SLICE_START, SLICE_END, list(SLICE_DOMAINS))
    return R.daily_domain_avg_value(kept)


def day_domain_value_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per charted day, one column per charted category."""
    typed = typed_ledger(spark, data_dir)
    kept = S.slice_report(typed, SLICE_START, SLICE_END, list(SLICE_DOMAINS))
    return S.grouped_matrix(kept, "txn_date", "domain", "value", SLICE_DOMAINS)


def location_count_dot_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities by mean transactions per bundle, lowest first, numbered."""
    report = R.location_avg_count(typed_ledger(spark, data_dir))
    return O.rank_by_measure(report, "location", "avg_transaction_count")


def domain_value_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The priority list with each total value scaled against the largest."""
    # Written first: the report and its largest value are read separately.
    report = stored(R.domain_priority(typed_ledger(spark, data_dir)), "priority")
    ordered = report.orderBy(*R.report_order("domain_priority"))
    return S.scale_to_max(ordered, "total_value", 1000.0, out="bubble_size")


def domain_bubble_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marker sizes 100 to 1000 for the priority bubble chart."""
    scaled = domain_value_scaled(spark, data_dir)
    sized = S.bubble_sizes(scaled, "bubble_size", (100.0, 1000.0), out="marker_size")
    return sized.select("domain", "total_transactions", "bubble_size", "marker_size")


def domain_dual_measure_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both priority measures on one category axis, in priority order."""
    report = R.domain_priority(typed_ledger(spark, data_dir))
    order = [F.col("total_transactions").desc_nulls_last(), F.col("domain").asc_nulls_first()]
    return S.dual_measure_series(
        report, "domain", ["total_transactions", "total_value"], order
    )


def daily_domain_count_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean transactions per bundle per day and category, on a timestamp
    axis."""
    typed = typed_ledger(spark, data_dir)
    day = typed.withColumn("day", F.col("txn_date").cast("timestamp_ntz"))
    out = S.series_mean(day, "day", "txn_count", "domain", "avg_transaction_count", "lines")
    return out.select("day", "domain", "avg_transaction_count", "lines")


def top_days_by_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest business days by summed transaction count."""
    days = R.conditional_sums(
        typed_ledger(spark, data_dir),
        ["txn_date"],
        F.col("txn_date").isNotNull() & F.col("txn_count").isNotNull(),
        {"total_transactions": "txn_count"},
    )
    order = [F.col("total_transactions").desc(), F.col("txn_date").asc()]
    top = O.preview_top_n(days, order, n=10)
    return top.select("position", "txn_date", "total_transactions")


def ledger_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every uploaded ledger line, typed, as written to a new table under the
    session's checkpoint folder."""
    return write_typed_ledger(spark, data_dir, scratch_path(spark, "typed-ledger"))


def ledger_preview_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 1000 typed lines by file name and line number: a small,
    repeatable sample for local inspection.  Only these lines are typed."""
    return type_ledger(
        O.bounded_subset(ledger_rows(spark, data_dir), 1000, ["src_file", "line_no"])
    )


def write_typed_ledger(
    spark: SparkSession, data_dir: str, path: str, tasks_per_month: int = 16
) -> DataFrame:
    """Write the typed ledger as a Parquet table partitioned by business
    year and month, and return the table as read back.

    Each month is spread over ``tasks_per_month`` writer tasks by a hash of
    the line's file and number, so a busy month is not written by one task
    and a quiet one does not leave many small files.  ``path`` must not
    exist yet.
    """
    typed = typed_ledger(spark, data_dir)
    spread = F.pmod(F.xxhash64("src_file", "line_no"), F.lit(tasks_per_month))
    typed.repartition("year", "month", spread).write.partitionBy("year", "month").parquet(path)
    return spark.read.parquet(path).select(*typed.columns)
