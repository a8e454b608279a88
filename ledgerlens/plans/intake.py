"""Taking new CSV files from the landing folder into the clean ledger.

Each run writes what it adds under a new name and records its files last.  What a
stopped run has written is named by no record; readers ignore it, and the next run
takes the same files again.  Nothing is deleted.

Layout under a folder ``root``; every table has one part for each run::

    taken_files     one row for each file taken: the record
    clean_ledger    the published ledger (first run), then the lines added
    quarantine      bad lines with their reasons
    resent_files    the files that the published ledger leaves out (first run)
    contents        what tells a file sent again
    totals          sums of the clean ledger, enough for the reports
    <report>        the seven reports on the whole clean ledger, as of the run
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import clean_ledger as C
from ledgerlens.operators import quality as Q
from ledgerlens.operators import reports as R
from ledgerlens.plans.insights import write_all
from ledgerlens.plans.publishing import CLEAN_COLUMNS, LEDGER_TABLES, write_clean_ledger
from ledgerlens.session import stored
from ledgerlens.sources.landing import landed_lines
from ledgerlens.sources.ledger import RAW_TEXT_COLUMNS, city_directory, domain_codes, ledger_rows

CONTENT = ["distinct_lines", "first_sum", "second_sum"]


def _run_path(root: str, table: str, run: int, attempt: str) -> str:
    return os.path.join(root, table, f"run={run}", f"attempt={attempt}")


def taken_files(spark: SparkSession, root: str) -> DataFrame | None:
    """One row for each file taken so far, with its ``run`` and ``attempt``; None
    before the first run has ended."""
    try:
        return spark.read.parquet(os.path.join(root, "taken_files"))
    except AnalysisException:
        return None


def read_taken(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The rows of a table written by runs that ended, with their ``run``."""
    ended = taken_files(spark, root).select("run", "attempt").distinct()
    rows = spark.read.parquet(os.path.join(root, table))
    return rows.join(ended, ["run", "attempt"], "left_semi").drop("attempt")


def current_report(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the seven reports, as of the last run."""
    last = taken_files(spark, root).agg(F.max("run")).scalar()
    return read_taken(spark, root, name).where(F.col("run") == last).drop("run").orderBy(*R.report_order(name))


def _contents(lines: DataFrame) -> DataFrame:
    """What each file holds; an empty text counts as NULL."""
    texts = {name: F.nullif(F.col(name), F.lit("")) for name in RAW_TEXT_COLUMNS}
    return Q.file_contents(lines.withColumns(texts)).select("src_file", "landed_at", *CONTENT)


def sent_before(new: DataFrame, known: DataFrame) -> DataFrame:
    """``src_file`` and ``copy_of`` of the files of ``new`` that hold the same lines
    as one of ``known`` or as one of ``new`` that landed before them.

    ``copy_of`` is the earliest landed of those, then the one with the smaller name.
    """
    first = F.min(F.struct("landed_at", "src_file"))
    earliest = new.groupBy(*CONTENT).agg(first.alias("new"))
    held = known.join(earliest, CONTENT, "left_semi").groupBy(*CONTENT).agg(first.alias("known"))
    other = F.when(F.col("new.src_file") != F.col("src_file"), F.col("new"))
    return (
        new.join(earliest, CONTENT)
        .join(held, CONTENT, "left")
        .select("src_file", F.least("known", other)["src_file"].alias("copy_of"))
        .where("copy_of IS NOT NULL")
    )


def take_in(spark: SparkSession, data_dir: str, files: DataFrame, root: str) -> int:
    """Take the files that no earlier run has taken; return how many there were.

    ``files`` has ``src_file``, ``landed_at`` and ``content``.  The first run also
    publishes the ledger of ``data_dir``, which the lines are added to.
    """
    before = taken_files(spark, root)
    if before is not None:
        files = files.join(before.select("src_file"), "src_file", "left_anti")
    # One row for each new file, without its text.
    arrived = stored(files.select("src_file", "landed_at"), "arrived-files")
    number = arrived.count()
    if not number:
        return 0
    run = 1 if before is None else before.agg(F.max("run")).first()[0] + 1
    attempt = f"a{uuid.uuid4().hex}"
    lines = stored(landed_lines(files), "landed-lines")
    contents = stored(_contents(lines), "landed-contents")

    names = [*LEDGER_TABLES, "contents", *R.REPORT_ORDER]
    paths = {name: _run_path(root, name, run, attempt) for name in names}
    if before is None:
        write_clean_ledger(spark, data_dir, paths)
        held = stored(_contents(ledger_rows(spark, data_dir)), "ledger-contents")
    else:
        held = read_taken(spark, root, "contents")
    copies = stored(sent_before(contents, held), "landed-copies")

    judged = stored(
        Q.judge_lines(lines.join(copies, "src_file", "left_anti"), domain_codes(spark, data_dir)), "judged-lines"
    )
    good = Q.clean_lines(judged).withColumn("domain", Q.clean_label("domain"))
    added = stored(C.with_city(good, city_directory(spark, data_dir)).select(*CLEAN_COLUMNS), "added-lines")
    tables = {
        "clean_ledger": added,
        "quarantine": Q.quarantine(judged),
        "contents": contents if before is not None else held.unionByName(contents),
        "totals": C.city_grain(added),
    }
    # In the first run they join what was published.
    write_all(tables, paths, mode="append")
    totals = spark.read.parquet(paths["totals"])
    if before is not None:
        totals = totals.unionByName(read_taken(spark, root, "totals").drop("run"))
    write_all(R.reports_from_grain(totals, sort=False), paths)

    counted = lines.groupBy("src_file").agg(F.count("*").alias("lines"))
    judged_files = judged.groupBy("src_file").agg(
        F.count_if(F.col("reason").isNotNull()).alias("bad_lines"),
        F.count_if(F.col("reason").isNull()).alias("added_lines"),
        F.sum(F.when(F.col("reason").isNull(), F.col("_value"))).alias("added_value"),
        F.sum(F.when(F.col("reason").isNull(), F.col("_count"))).alias("added_transactions"),
    )
    sums = ["bad_lines", "added_lines", "added_value", "added_transactions"]
    record = (
        arrived.join(counted, "src_file", "left").join(copies, "src_file", "left").join(judged_files, "src_file", "left")
        .select("src_file", "landed_at", "lines", "copy_of", *sums)
        .fillna(0, ["lines", *sums])
    )
    record.coalesce(1).write.parquet(_run_path(root, "taken_files", run, attempt))
    return number
