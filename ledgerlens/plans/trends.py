"""Trend jobs: growth, running totals and slopes per spending category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import trends as T
from ledgerlens.plans.reports import typed_ledger


def domain_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month growth of each category's total value."""
    return T.monthly_growth(typed_ledger(spark, data_dir))


def domain_rolling_7day_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day running total of value per category."""
    return T.rolling_value(typed_ledger(spark, data_dir), days=7)


def domain_value_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares daily trend of each category's total value."""
    return T.value_trend(typed_ledger(spark, data_dir))
