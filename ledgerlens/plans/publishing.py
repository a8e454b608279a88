"""Jobs on the clean ledger: every usable line once, on directory cities and
known categories."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import branches
from ledgerlens.operators import clean_ledger as C
from ledgerlens.operators import quality as Q
from ledgerlens.operators import reports as R
from ledgerlens.operators.levels import level_shifts
from ledgerlens.plans.insights import write_all
from ledgerlens.session import scratch_path, stored
from ledgerlens.sources.ledger import (
    city_directory,
    domain_codes,
    ledger_rows,
    ledger_uploads,
    read_table,
)

CLEAN_COLUMNS = [
    "src_file", "line_no", "landed_at", "txn_date", "domain", "location",
    "city_id", "city", "state", "value", "txn_count",
]


LEDGER_TABLES = ["quarantine", "resent_files", "clean_ledger", "totals"]


def write_clean_ledger(spark: SparkSession, data_dir: str, paths: dict[str, str]) -> None:
    """Write the clean ledger, what was left out of it, and its sums as new tables.

    ``quarantine`` has the unusable lines with their reasons, ``resent_files``
    the files that repeat an earlier one, ``totals`` the sums that the seven reports
    are made from.
    """
    raw = ledger_rows(spark, data_dir)
    Q.resent_files(raw).write.parquet(paths["resent_files"])

    judged = Q.judge_lines(raw, domain_codes(spark, data_dir))
    lines = C.usable_lines(Q.clean_lines(judged), spark.read.parquet(paths["resent_files"]))
    places = C.known_places(raw, city_directory(spark, data_dir))
    clean = lines.join(places, "location", "left").select(*CLEAN_COLUMNS)
    write_all({"quarantine": Q.quarantine(judged), "clean_ledger": clean}, paths)

    C.city_grain(spark.read.parquet(paths["clean_ledger"])).write.parquet(paths["totals"])


def publish_clean_ledger(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write the tables of :func:`write_clean_ledger` and the seven reports made from
    the clean ledger under ``out_dir``; return their paths by name."""
    paths = {name: os.path.join(out_dir, name) for name in [*LEDGER_TABLES, *R.REPORT_ORDER]}
    write_clean_ledger(spark, data_dir, paths)
    write_all(R.reports_from_grain(spark.read.parquet(paths["totals"]), sort=False), paths)
    return paths


def clean_ledger_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the clean ledger under the session's checkpoint folder and return
    it as written."""
    paths = publish_clean_ledger(spark, data_dir, scratch_path(spark, "clean-ledger"))
    return spark.read.parquet(paths["clean_ledger"])


def _usable_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = ledger_rows(spark, data_dir)
    valid = Q.clean_lines(Q.judge_lines(raw, domain_codes(spark, data_dir)))
    # Written, so that Spark knows how short the list is and moves no lines to meet it.
    return C.usable_lines(valid, stored(Q.resent_files(raw), "resent-files"))


def monthly_value_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each category's total for a month changed as later files landed."""
    return C.monthly_restatements(_usable_lines(spark, data_dir))


def _city_totals(spark: SparkSession, data_dir: str, period: Column) -> DataFrame:
    """Lines, value and transactions of the clean ledger per city, category and
    ``period``, written as a table; lines of no single city have NULL ones."""
    sums = [F.sum(name).alias(name) for name in ("lines", "value", "transactions")]
    per_text = stored(
        _usable_lines(spark, data_dir)
        .groupBy("location", "domain", period)
        .agg(F.count("*").alias("lines"), F.sum("value").alias("value"), F.sum("txn_count").alias("transactions")),
        "text-totals",
    )
    name = per_text.columns[2]
    placed = C.with_city(per_text, city_directory(spark, data_dir))
    return stored(placed.groupBy("city_id", "city", "state", "domain", name).agg(*sums), "city-totals")


def city_domain_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a city and category's transactions are unusual for the
    weekday: outages, or card use worth a look."""
    return C.unusual_days(_city_totals(spark, data_dir, F.col("txn_date")).where("city_id IS NOT NULL"))


def category_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks in which a city and category's transactions moved to a lastingly
    higher or lower level: real growth or loss, not noise."""
    week = F.trunc("txn_date", "week").alias("week")
    return level_shifts(_city_totals(spark, data_dir, week).where("city_id IS NOT NULL"))


def growth_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each city and category grew against last year by more or by larger
    transactions."""
    month = F.trunc("txn_date", "month").alias("month")
    return C.growth_drivers(_city_totals(spark, data_dir, month).where("city_id IS NOT NULL"))


def write_subtotal_cube(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the totals of every place, category and period as a new table."""
    C.subtotal_cube(_city_totals(spark, data_dir, F.col("txn_date"))).write.parquet(path)


def subtotal_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """The totals for every combination of place, category and period, for
    dashboards; written under the session's checkpoint folder and read back."""
    path = scratch_path(spark, "subtotal-cube")
    write_subtotal_cube(spark, data_dir, path)
    return spark.read.parquet(path)


def branch_upload_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per branch, how late its files land and which are missing."""
    return branches.upload_delays(
        read_table(spark, data_dir, "upload_slips"), ledger_uploads(spark, data_dir)
    )
