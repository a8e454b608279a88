"""Data-quality jobs over the uploaded ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import quality as Q
from ledgerlens.plans.insights import write_all
from ledgerlens.plans.reports import typed_ledger
from ledgerlens.session import scratch_path
from ledgerlens.sources.ledger import domain_codes, ledger_rows, ledger_uploads


def ledger_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that cannot be used, one per distinct line, with the first
    failing reason and the raw texts.  The quarantine and the clean ledger are
    written as new tables under the session's checkpoint folder."""
    paths = write_ledger_split(spark, data_dir, scratch_path(spark, "ledger-split"))
    return spark.read.parquet(paths["quarantine"])


def write_ledger_split(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Judge every line and write the quarantine and the clean ledger.

    Returns the paths of the two tables, which must not exist yet.  Each is written
    straight from the ledger, as concurrent jobs, so valid lines are written once.
    """
    judged = Q.judge_lines(ledger_rows(spark, data_dir), domain_codes(spark, data_dir))
    tables = {"quarantine": Q.quarantine(judged), "clean_ledger": Q.clean_lines(judged)}
    paths = {name: f"{out_dir}/{name}" for name in tables}
    write_all(tables, paths)
    return paths


def upload_manifest_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each uploaded file against its manifest and the expected header."""
    return Q.manifest_check(ledger_uploads(spark, data_dir), ledger_rows(spark, data_dir))


def duplicate_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines read more than once from the same file."""
    return Q.duplicate_lines(ledger_rows(spark, data_dir))


def resent_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that repeat an earlier-landed file line for line."""
    return Q.resent_files(ledger_rows(spark, data_dir))


def late_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: how far business dates lag behind landing."""
    return Q.late_lines(typed_ledger(spark, data_dir))


def late_line_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business day, the share of its lines that landed more than seven
    days later: how long a day's figures keep changing after it."""
    return Q.late_share_by_day(typed_ledger(spark, data_dir))


def frequent_bad_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which layouts of unusable texts cost the most lines, and whether they still
    arrive, to decide which to repair at the source."""
    return Q.bad_text_layouts(Q.judge_lines(ledger_rows(spark, data_dir), domain_codes(spark, data_dir)))
