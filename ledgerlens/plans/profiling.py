"""Profiling jobs: the first facts printed about a raw ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import profile as P
from ledgerlens.plans.reports import typed_ledger
from ledgerlens.sources.ledger import RAW_TEXT_COLUMNS, ledger_rows


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column count of the raw ledger."""
    return P.table_shape(ledger_rows(spark, data_dir))


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw ledger's columns as rows, with how many values each holds."""
    return P.schema_profile(ledger_rows(spark, data_dir))


def describe_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of the five raw text columns, before typing."""
    return P.describe_text_columns(ledger_rows(spark, data_dir), RAW_TEXT_COLUMNS)


def describe_typed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of the typed amount and count columns."""
    return P.describe_columns(typed_ledger(spark, data_dir), ["value", "txn_count"])


def value_count_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of value and count over every line, NULL read as 0."""
    return P.correlation(typed_ledger(spark, data_dir), "value", "txn_count", nulls="zero")


def value_count_correlation_skip_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of value and count over lines where both are present."""
    return P.correlation(typed_ledger(spark, data_dir), "value", "txn_count", nulls="skip")


def value_count_correlation_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: complete value-count pairs and their correlation."""
    return P.correlation_by(typed_ledger(spark, data_dir), "location", "value", "txn_count")
