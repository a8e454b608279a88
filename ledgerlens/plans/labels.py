"""Label-cleaning jobs: city and category texts mapped to the directory and
the code list, and the reports rolled up by the cleaned labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import labels as L
from ledgerlens.operators.suggestions import city_suggestions
from ledgerlens.plans.reports import typed_ledger
from ledgerlens.session import stored
from ledgerlens.sources.ledger import city_directory, domain_codes, ledger_rows


def location_label_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct city text of the ledger with the directory city it names."""
    return L.location_label_map(ledger_rows(spark, data_dir), city_directory(spark, data_dir))


def domain_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct category text with its cleaned code and whether it is known."""
    return L.domain_label_variants(ledger_rows(spark, data_dir), domain_codes(spark, data_dir))


def clean_location_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per directory city; unmatched city texts form one NULL group."""
    return L.clean_location_totals(typed_ledger(spark, data_dir), city_directory(spark, data_dir))


def state_domain_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per state and cleaned category code."""
    return L.state_domain_totals(typed_ledger(spark, data_dir), city_directory(spark, data_dir))


def clean_domain_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """The priority list on cleaned category codes, most transactions first."""
    return L.clean_domain_priority(typed_ledger(spark, data_dir), domain_codes(spark, data_dir))


def clean_daily_domain_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals per cleaned category code, the clean counterpart of the
    daily totals for category trend charts."""
    return L.clean_daily_totals(typed_ledger(spark, data_dir), domain_codes(spark, data_dir))


def city_text_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every city text that names no single directory city, the cities whose
    names stand in it most nearly, to repair its lines."""
    directory = city_directory(spark, data_dir)
    unmatched = L.location_label_map(ledger_rows(spark, data_dir), directory).where("city_id IS NULL")
    found = city_suggestions(stored(unmatched.select("location", "lines"), "unmatched-texts"), directory)
    return found.select("location", "city_id", "city", "distance", "lines")
