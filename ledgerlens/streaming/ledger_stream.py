"""Reports kept current as upload files land, with Structured Streaming.

Ledger lines are read as a stream of Parquet files from a landing folder.
Totals are Spark's stateful streaming aggregates: their state lives in the
query's checkpoint folder, so a restarted query resumes from its saved
offsets and state and never counts a file twice.  No watermark is set, so a
line is counted however late it arrives; the state holds one row per group
(per city, per category, or per day and category).

Each micro-batch's output goes through ``foreachBatch`` into its own folder
``batch=<id>/attempt=<id>``; once it is complete, the attempt is recorded in
a log beside the table.  A batch that is replayed after a restart writes a
second attempt with the same rows.  Readers take one recorded attempt per
batch, so the sink is exactly-once without deleting anything.  Readers of
the totals take the latest row per key; :func:`compact` writes that state
as a snapshot now and then, so reads need only the batches after it.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import quality as Q
from ledgerlens.operators.typing import type_ledger
from ledgerlens.session import stored

# Schema of a landed ledger line, as the batch table stores it.
LINE_SCHEMA = (
    "src_file string, line_no bigint, landed_at timestamp_ntz, txn_date string, "
    "domain string, location string, value string, txn_count string"
)


def read_landing(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Ledger lines as a stream of the Parquet files under ``landing_dir``,
    oldest file first."""
    reader = spark.readStream.schema(LINE_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _write_attempt(rows: DataFrame, table: str, part: str) -> None:
    """Write ``rows`` as a new attempt at ``part`` of a table, then record it.

    A stop while the rows are written leaves an attempt without a record.
    """
    attempt = os.path.join(part, f"attempt=a{uuid.uuid4().hex}")
    rows.write.parquet(os.path.join(table, attempt))
    rows.sparkSession.range(1).coalesce(1).write.parquet(os.path.join(f"{table}_log", attempt))


def _recorded_rows(spark: SparkSession, table: str, part: str) -> DataFrame | None:
    """The rows of one recorded attempt at each ``part`` of a table."""
    try:
        rows, log = spark.read.parquet(table), spark.read.parquet(f"{table}_log")
    except AnalysisException:
        return None
    chosen = log.groupBy(part).agg(F.min("attempt").alias("attempt"))
    return rows.join(chosen, [part, "attempt"], "left_semi").drop("attempt")


def _batch_writer(out_dir: str, name: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        _write_attempt(batch, os.path.join(out_dir, name), f"batch={batch_id}")

    return write


def _run(writer, checkpoint: str, outputs_update: bool = True) -> None:
    mode = "update" if outputs_update else "append"
    query = (
        writer.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def batch_rows(spark: SparkSession, out_dir: str, name: str) -> DataFrame | None:
    """All rows a sink has written, one attempt per batch, with ``batch``."""
    return _recorded_rows(spark, os.path.join(out_dir, name), "batch")


def latest_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """For every key, the values of the latest batch that emitted it."""
    values = [c for c in rows.columns if c not in keys and c != "batch"]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def _snapshot_root(out_dir: str, name: str) -> str:
    return os.path.join(out_dir, f"{name}_snapshot")


def current_rows(spark: SparkSession, out_dir: str, name: str) -> DataFrame | None:
    """The rows needed to know a sink's current state: its newest snapshot
    (see :func:`compact`), as of its batch, and the batches written after
    it.  The filter on ``batch`` prunes older batch folders unread."""
    rows = batch_rows(spark, out_dir, name)
    snaps = _recorded_rows(spark, _snapshot_root(out_dir, name), "upto")
    if snaps is None:
        return rows
    upto = snaps.agg(F.max("upto")).first()[0]
    snapshot = (
        snaps.where(F.col("upto") == upto)
        .drop("upto")
        .withColumn("batch", F.lit(upto).cast(rows.schema["batch"].dataType))
    )
    return snapshot.unionByName(rows.where(F.col("batch") > upto))


def compact(spark: SparkSession, out_dir: str, name: str, keys: list[str]) -> int | None:
    """Write the latest row of every key of a sink as a snapshot, so later
    reads skip the batches it covers; return the last batch it covers.

    Nothing is deleted: batch folders stay, and a snapshot written twice
    for the same batch is read once.
    """
    rows = current_rows(spark, out_dir, name)
    if rows is None:
        return None
    upto = rows.agg(F.max("batch")).first()[0]
    _write_attempt(latest_per_key(rows, keys), _snapshot_root(out_dir, name), f"upto={upto}")
    return int(upto)


# --- Streaming totals ------------------------------------------------------


def update_location_totals(lines: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Process newly landed lines into the per-city totals."""
    typed = type_ledger(lines)
    totals = typed.groupBy("location").agg(
        F.sum("txn_count").alias("total_transactions"),
        F.sum("value").alias("total_value"),
        F.count("txn_count").alias("number_of_transactions"),
    )
    _run(totals.writeStream.foreachBatch(_batch_writer(out_dir, "location_totals")), checkpoint)


def location_totals_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The per-city totals as the sink holds them now."""
    rows = current_rows(spark, out_dir, "location_totals")
    out = latest_per_key(rows, ["location"])
    return out.orderBy(F.col("total_value").desc_nulls_last(), F.col("location").asc_nulls_first())


def update_domain_priority(lines: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Process newly landed lines into the per-category priority totals."""
    typed = type_ledger(lines)
    totals = typed.groupBy("domain").agg(
        F.sum("txn_count").alias("total_transactions"),
        F.sum("value").alias("total_value"),
    )
    _run(totals.writeStream.foreachBatch(_batch_writer(out_dir, "domain_priority")), checkpoint)


def domain_priority_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The priority list as the sink holds it now."""
    rows = current_rows(spark, out_dir, "domain_priority")
    out = latest_per_key(rows, ["domain"])
    return out.orderBy(
        F.col("total_transactions").desc_nulls_last(), F.col("domain").asc_nulls_first()
    )


def update_daily_domain_avg(lines: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Process newly landed lines into per-day, per-category value sums and
    counts; lines of old days update those days."""
    typed = type_ledger(lines)
    totals = typed.groupBy("txn_date", "domain").agg(
        F.sum("value").alias("total_value"), F.count("value").alias("value_lines")
    )
    _run(totals.writeStream.foreachBatch(_batch_writer(out_dir, "daily_domain")), checkpoint)


def daily_domain_avg_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The per-day, per-category mean value as the sink holds it now."""
    rows = current_rows(spark, out_dir, "daily_domain")
    latest = latest_per_key(rows, ["txn_date", "domain"])
    avg = F.try_divide(F.col("total_value").cast("double"), F.col("value_lines").cast("double"))
    return latest.select("txn_date", "domain", avg.alias("avg_transaction_value")).orderBy(
        F.col("txn_date").asc_nulls_first(), F.col("domain").asc_nulls_first()
    )


# --- Streaming validation --------------------------------------------------


def update_quarantine(
    lines: DataFrame, codes: DataFrame, out_dir: str, checkpoint: str
) -> None:
    """Judge newly landed lines one by one: bad lines go to the quarantine,
    valid lines, typed, to the clean ledger.

    Each line is judged once; judged lines are kept in a table, not in memory."""
    quarantine_sink = _batch_writer(out_dir, "quarantine")
    clean_sink = _batch_writer(out_dir, "clean_ledger")

    def route(batch: DataFrame, batch_id: int) -> None:
        judged = stored(Q.judge_lines(batch, codes), "judged-lines")
        quarantine_sink(
            judged.where(F.col("reason").isNotNull()).select(
                "src_file", "line_no", "reason", "txn_date", "domain", "location", "value",
                "txn_count",
            ),
            batch_id,
        )
        clean_sink(Q.clean_lines(judged), batch_id)

    _run(lines.writeStream.foreachBatch(route), checkpoint, outputs_update=False)


def quarantine_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantine: one row per distinct bad (file, line)."""
    rows = batch_rows(spark, out_dir, "quarantine")
    if rows is None:
        raise ValueError(f"no batch has been processed into {out_dir}")
    return rows.drop("batch").dropDuplicates(["src_file", "line_no"])


def clean_ledger_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The valid lines appended so far, typed."""
    return batch_rows(spark, out_dir, "clean_ledger").drop("batch")


# --- Lines passed on once ----------------------------------------------------


def _earlier_rows(batch: DataFrame, batch_id: int, out_dir: str, name: str, schema: str) -> DataFrame:
    """What a sink held before batch ``batch_id``: the same however often the
    batch is run."""
    spark = batch.sparkSession
    rows = batch_rows(spark, out_dir, name)
    if rows is None:
        return spark.createDataFrame([], schema)
    return rows.where(F.col("batch") < batch_id).drop("batch")


CONTENT = ["distinct_lines", "first_sum", "second_sum"]
_FILE_SCHEMA = (
    "src_file string, landed_at timestamp_ntz, distinct_lines bigint, "
    "first_sum decimal(38,0), second_sum decimal(38,0)"
)


def pass_lines_once(lines: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Pass on each newly landed line, typed, unless it was passed on before.

    Repeated reads of a line pass once.  A file whose lines all equal those of a
    file that landed before it is a resent one and passes none.  Files are
    compared by the number of their different lines and two sums of their hashes,
    so only one row for each file is kept to compare with.

    A file should land whole.  Of one that lands in pieces every line still passes
    once, but it is compared with others piece by piece.
    """
    line_sink, file_sink = _batch_writer(out_dir, "passed_lines"), _batch_writer(out_dir, "seen_files")

    def route(batch: DataFrame, batch_id: int) -> None:
        earlier = _earlier_rows(batch, batch_id, out_dir, "seen_files", _FILE_SCHEMA)
        files = stored(Q.file_contents(batch).select("src_file", "landed_at", *CONTENT), "landed-files")
        first = files.groupBy(*CONTENT).agg(F.min(F.struct("landed_at", "src_file")).alias("first"))
        fresh = first.join(earlier, CONTENT, "left_anti").select("first.src_file")
        new = type_ledger(batch.join(fresh, "src_file", "left_semi"))
        # Moved first, so that lines are sorted once and not by the tasks that read them as well.
        passing = new.repartition("src_file", "line_no").dropDuplicates(["src_file", "line_no"])
        known = earlier.select("src_file").join(files, "src_file", "left_semi")
        if not known.isEmpty():
            # Files that go on, or are read again: their lines are looked up one by one.
            passed = batch_rows(batch.sparkSession, out_dir, "passed_lines").where(F.col("batch") < batch_id)
            passing = passing.join(passed.join(known, "src_file", "left_semi"), ["src_file", "line_no"], "left_anti")
        line_sink(passing, batch_id)
        file_sink(files, batch_id)

    _run(lines.writeStream.foreachBatch(route), checkpoint, outputs_update=False)


def passed_lines_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every line passed on so far."""
    return batch_rows(spark, out_dir, "passed_lines").drop("batch")


# --- Overdue uploads ---------------------------------------------------------

SLIP_SCHEMA = "src_file string, branch_id bigint, seq_no bigint, business_date date"
UPLOAD_SCHEMA = "src_file string, landed_at timestamp_ntz"
# A branch's file is due by the end of this calendar day after its business day.
DAYS_TO_LAND = 3


def read_notices(
    spark: SparkSession, slips_dir: str, uploads_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Slips and landed uploads as one stream, each from the Parquet files under
    its folder; a slip has no landing time, an upload no branch."""
    streams = []
    for schema, folder in ((SLIP_SCHEMA, slips_dir), (UPLOAD_SCHEMA, uploads_dir)):
        reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        streams.append(reader.parquet(folder))
    return streams[0].unionByName(streams[1], allowMissingColumns=True)


def _due() -> Column:
    """The first moment at which a file has missed its day."""
    return F.date_add("business_date", DAYS_TO_LAND + 1).cast("timestamp_ntz")


def branch_files(notices: DataFrame) -> DataFrame:
    """Per branch and number, the earliest business day on its slips and the
    earliest landing of any file they name."""
    slips = notices.where("landed_at IS NULL").select("src_file", "branch_id", "seq_no", "business_date")
    landed = notices.where("landed_at IS NOT NULL").groupBy("src_file").agg(F.min("landed_at").alias("landed_at"))
    return (
        slips.join(landed, "src_file", "left")
        .groupBy("branch_id", "seq_no")
        .agg(F.min("business_date").alias("business_date"), F.min("landed_at").alias("landed_at"))
    )


def update_overdue_uploads(notices: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Take in new slips and uploads, and write a warning for each file that had
    not landed when it was due.

    The latest landing seen is the time of day here, so a warning comes with the
    first upload that lands after the file was due, whether or not the file has
    landed by then.  Each file is warned of once.  One row for each slip and
    upload is kept and read again with every batch; ledger lines are not.
    """
    notice_sink, warning_sink = _batch_writer(out_dir, "notices"), _batch_writer(out_dir, "warnings")
    warning_schema = "branch_id bigint, seq_no bigint, business_date date, due timestamp_ntz"

    def route(batch: DataFrame, batch_id: int) -> None:
        new = stored(batch, "new-notices")
        every = _earlier_rows(new, batch_id, out_dir, "notices", f"{SLIP_SCHEMA}, landed_at timestamp_ntz").unionByName(new)
        warned = _earlier_rows(new, batch_id, out_dir, "warnings", warning_schema)
        now = every.agg(F.max("landed_at")).scalar()
        overdue = branch_files(every).withColumn("due", _due()).where(
            (F.col("due") <= now) & (F.col("landed_at").isNull() | (F.col("landed_at") >= F.col("due")))
        )
        key = [F.struct(rows["branch_id"], rows["seq_no"]) for rows in (overdue, warned)]
        fresh = overdue.join(warned, key[0].eqNullSafe(key[1]), "left_anti")
        warning_sink(fresh.select("branch_id", "seq_no", "business_date", "due"), batch_id)
        notice_sink(new, batch_id)

    _run(notices.writeStream.foreachBatch(route), checkpoint, outputs_update=False)


def overdue_warnings(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every warning written so far."""
    return batch_rows(spark, out_dir, "warnings").drop("batch")


def upload_status(spark: SparkSession, out_dir: str) -> DataFrame:
    """Whether each branch file has landed, and in time, as far as is known."""
    files = branch_files(batch_rows(spark, out_dir, "notices"))
    status = (
        F.when(F.col("business_date").isNull(), "undated")
        .when(F.col("landed_at").isNull(), "missing")
        .when(F.col("landed_at") >= _due(), "late")
        .otherwise("on_time")
    )
    return files.withColumn("status", status)
