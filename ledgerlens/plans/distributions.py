"""Distribution jobs behind the box plot, the violin plot and the cheap
sketches of the full ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import distributions as D
from ledgerlens.operators.typing import coerce_numeric
from ledgerlens.plans.reports import typed_ledger
from ledgerlens.sources.ledger import ledger_rows


def _lenient_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger lines with the count read as any decimal number, the way the
    box plot reads it."""
    raw = ledger_rows(spark, data_dir).select("src_file", "line_no", "location", "txn_count")
    return coerce_numeric(raw, ["txn_count"])


def count_box_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of transactions per bundle for every city."""
    return D.box_stats(_lenient_counts(spark, data_dir), "location", "txn_count")


def count_box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bundles whose count lies outside their city's box-plot fences."""
    return D.box_outliers(
        _lenient_counts(spark, data_dir), "location", "txn_count", ["src_file", "line_no"]
    )


def location_value_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of bundle value per city: the violin plot's numbers."""
    return D.violin_density(typed_ledger(spark, data_dir), "location", "value")


def value_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of bundle value per category."""
    out = D.approx_quartiles(typed_ledger(spark, data_dir), "domain", "value")
    return out.select("domain", "n", "q1", "median", "q3")


def location_distinct_days_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of active business days per city."""
    typed = typed_ledger(spark, data_dir)
    return D.approx_distinct(typed, "location", "txn_date").select(
        "location", "lines", F.col("approx_days").cast("bigint").alias("approx_days")
    )
