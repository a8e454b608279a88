"""Run-after-run loading of newly landed upload files.

Each run takes the files of ``ledger_uploads`` that no earlier run has
recorded, in landing order, writes what it derives from their lines to a
fresh folder, and only then records the files in a small log.  A folder
that no log entry names belongs to a run that stopped before its end; it is
ignored and the next run redoes that work in a new folder, so every file is
counted exactly once whatever the run boundaries or stops.  Nothing is ever
deleted.

Layout under a warehouse folder ``root``::

    <table>/run=<n>/attempt=<id>/   data written by run n
    <table>_log/run=<n>/attempt=<id>/   files the run loaded (its commit)
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.typing import type_ledger
from ledgerlens.session import scratch_path, stored
from ledgerlens.sources.ledger import ledger_rows, ledger_uploads

TYPED_TABLE = "typed_ledger"
REPORT_TABLE = "daily_domain_report"
REPORT_KEYS = ["txn_date", "domain"]
# A report is read from at most so many runs.
RUNS_PER_SNAPSHOT = 16
# A backlog of files is taken in at most so many runs.
RUNS_PER_BACKLOG = 10


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def committed_runs(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """The log of ``table``: one row per loaded file with its run and
    attempt."""
    return _read(spark, os.path.join(root, f"{table}_log"))


def next_run(spark: SparkSession, root: str, table: str) -> int:
    """The number of the next run of ``table`` (1 for the first)."""
    log = committed_runs(spark, root, table)
    if log is None:
        return 1
    last = log.agg(F.max("run")).first()[0]
    return 1 if last is None else int(last) + 1


def pending_files(
    spark: SparkSession, data_dir: str, root: str, table: str, max_files: int
) -> DataFrame:
    """``src_file`` and ``landed_at`` of at most ``max_files`` files not yet recorded
    for ``table``, earliest landed first; written as a table."""
    uploads = ledger_uploads(spark, data_dir)
    log = committed_runs(spark, root, table)
    if log is not None:
        uploads = uploads.join(log.select("src_file"), "src_file", "left_anti")
    first = uploads.select("src_file", "landed_at").orderBy("landed_at", "src_file").limit(max_files)
    return stored(first, "pending-files")


def backlog_share(spark: SparkSession, data_dir: str, least: int = 8) -> int:
    """How many files a run takes so that all uploads need at most
    ``RUNS_PER_BACKLOG`` runs, and ``least`` at any rate.

    Each run has a cost of its own, and adds to what later runs list and read, so
    the number of runs must not grow with the backlog.
    """
    return max(least, -(-ledger_uploads(spark, data_dir).count() // RUNS_PER_BACKLOG))


def _run_folder(root: str, table: str, run: int, attempt: str) -> str:
    return os.path.join(root, table, f"run={run}", f"attempt={attempt}")


def commit_run(
    spark: SparkSession, root: str, table: str, run: int, attempt: str,
    files: DataFrame, whole: bool = False,
) -> None:
    """Record ``files`` as loaded by ``run``; written last, as one file.

    ``whole`` says that the run wrote all there is to know, so that readers can
    leave out the runs before it.
    """
    entries = files.select("src_file", "landed_at", F.lit(whole).alias("whole"))
    entries.coalesce(1).write.parquet(_run_folder(root, f"{table}_log", run, attempt))


def committed_rows(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """Rows of ``table`` written by committed attempts only, with their
    ``run``."""
    data = _read(spark, os.path.join(root, table))
    log = committed_runs(spark, root, table)
    if data is None or log is None:
        return None
    done = log.select("run", "attempt").distinct()
    return data.join(done, ["run", "attempt"], "left_semi").drop("attempt")


# --- The typed ledger, appended run by run ---------------------------------


def new_lines(spark: SparkSession, data_dir: str, files: DataFrame) -> DataFrame:
    """Typed lines of the given files.

    Files are loaded in the order they landed, so the range of their landing
    times, which reaches the Parquet scan, skips the parts of the ledger that
    other runs read.
    """
    first, last = files.agg(F.min("landed_at"), F.max("landed_at")).first()
    landed = F.col("landed_at").between(
        F.lit(first).cast("timestamp_ntz"), F.lit(last).cast("timestamp_ntz")
    )
    lines = ledger_rows(spark, data_dir).where(landed)
    return type_ledger(lines.join(files.select("src_file"), "src_file", "left_semi"))


def load_run(spark: SparkSession, data_dir: str, root: str, max_files: int = 64) -> int:
    """Append the next files to the typed ledger; return how many were
    loaded (0 when none is pending)."""
    files = pending_files(spark, data_dir, root, TYPED_TABLE, max_files)
    number = files.count()
    if not number:
        return 0
    run, attempt = next_run(spark, root, TYPED_TABLE), f"a{uuid.uuid4().hex}"
    new_lines(spark, data_dir, files).write.parquet(_run_folder(root, TYPED_TABLE, run, attempt))
    commit_run(spark, root, TYPED_TABLE, run, attempt, files)
    return number


def typed_ledger_table(spark: SparkSession, root: str) -> DataFrame:
    """The typed ledger as loaded so far, in typed-ledger columns."""
    rows = committed_rows(spark, root, TYPED_TABLE)
    if rows is None:
        raise ValueError(f"nothing has been loaded under {root}")
    return rows.drop("run")


def load_all(spark: SparkSession, data_dir: str, root: str, files_per_run: int = 64) -> int:
    """Run loads until no file is pending; return the number of runs."""
    runs = 0
    while load_run(spark, data_dir, root, files_per_run):
        runs += 1
    return runs


def ledger_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every upload file run by run into a new warehouse folder and
    return the typed ledger it holds."""
    root = scratch_path(spark, "warehouse")
    load_all(spark, data_dir, root, backlog_share(spark, data_dir))
    return typed_ledger_table(spark, root)


# --- The per-day, per-domain value report, merged run by run ---------------


def _key_match(left: DataFrame, right: DataFrame) -> list:
    return [left[k].eqNullSafe(right[k]) for k in REPORT_KEYS]


def current_report(spark: SparkSession, root: str) -> DataFrame | None:
    """The stored report: for every (day, domain), the row of the latest
    committed run that restated it.  Runs before the last one that wrote the whole
    report are not read."""
    rows = committed_rows(spark, root, REPORT_TABLE)
    if rows is None:
        return None
    last_whole = committed_runs(spark, root, REPORT_TABLE).where("whole").agg(F.max("run")).first()[0]
    latest = rows.where(F.col("run") >= (last_whole or 0)).groupBy(*REPORT_KEYS).agg(
        F.max_by(F.struct("total_value", "value_lines"), "run").alias("_r")
    )
    return latest.select(
        *REPORT_KEYS,
        F.col("_r.total_value").alias("total_value"),
        F.col("_r.value_lines").alias("value_lines"),
        F.try_divide(
            F.col("_r.total_value").cast("double"), F.col("_r.value_lines").cast("double")
        ).alias("avg_transaction_value"),
    )


def upsert_run(spark: SparkSession, data_dir: str, root: str, max_files: int = 64) -> int:
    """Merge the next files into the stored report; return how many files
    were merged.

    Only the (day, domain) groups the new lines touch are restated: their
    stored totals plus the new lines' totals.  Late lines reach old days the
    same way.  Untouched groups are not rewritten, except by every
    ``RUNS_PER_SNAPSHOT``-th run, which writes the whole report.
    """
    files = pending_files(spark, data_dir, root, REPORT_TABLE, max_files)
    number = files.count()
    if not number:
        return 0
    run, attempt = next_run(spark, root, REPORT_TABLE), f"a{uuid.uuid4().hex}"
    delta = new_lines(spark, data_dir, files).groupBy(*REPORT_KEYS).agg(
        F.sum("value").alias("total_value"), F.count("value").alias("value_lines")
    )
    stored = current_report(spark, root)
    parts, whole = delta, run % RUNS_PER_SNAPSHOT == 0
    if stored is not None:
        touched = stored if whole else stored.join(
            delta.select(*REPORT_KEYS), _key_match(stored, delta), "left_semi"
        )
        parts = delta.unionByName(touched.select(*REPORT_KEYS, "total_value", "value_lines"))
    restated = parts.groupBy(*REPORT_KEYS).agg(
        F.sum("total_value").alias("total_value"),
        F.sum("value_lines").cast("bigint").alias("value_lines"),
    )
    restated.write.parquet(_run_folder(root, REPORT_TABLE, run, attempt))
    commit_run(spark, root, REPORT_TABLE, run, attempt, files, whole)
    return number


def upsert_all(spark: SparkSession, data_dir: str, root: str, files_per_run: int = 64) -> int:
    """Merge runs until no file is pending; return the number of runs."""
    runs = 0
    while upsert_run(spark, data_dir, root, files_per_run):
        runs += 1
    return runs


def daily_domain_report_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every upload file, run by run, into a report kept in a new
    warehouse folder and return the stored report."""
    root = scratch_path(spark, "report")
    upsert_all(spark, data_dir, root, backlog_share(spark, data_dir))
    report = current_report(spark, root)
    if report is None:
        raise ValueError("no upload files to merge")
    return report
