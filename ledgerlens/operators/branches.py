"""How branches keep up with sending their files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def upload_delays(slips: DataFrame, uploads: DataFrame) -> DataFrame:
    """Per branch: its files, the days from business day to landing, and the
    numbers missing from its file sequence.

    A number sent more than once counts as its earliest landed file.  Slips of
    files that have not landed do not count.
    """
    landed = slips.join(uploads.select("src_file", "landed_at"), "src_file")
    numbered = landed.groupBy("branch_id", "seq_no").agg(
        F.min(F.struct("landed_at", "src_file", "business_date")).alias("file")
    )
    # Only neighbouring numbers are compared, so a long sequence streams by.
    following = F.lead("seq_no").over(Window.partitionBy("branch_id").orderBy("seq_no"))
    gaps = numbered.withColumn("following", following).withColumn(
        "gap",
        F.when(
            F.col("following") > F.col("seq_no") + 1,
            F.sequence(F.col("seq_no") + 1, F.col("following") - 1),
        ),
    )
    delay = F.datediff(F.to_date("file.landed_at"), "file.business_date")
    per_branch = gaps.groupBy("branch_id").agg(
        F.count("*").alias("files"),
        F.avg(delay).alias("avg_delay_days"),
        F.max(delay).alias("max_delay_days"),
        F.min("seq_no").alias("first_seq_no"),
        F.max("seq_no").alias("last_seq_no"),
        F.array_sort(F.flatten(F.collect_list("gap"))).alias("missing_seq_nos"),
    )
    return per_branch.select(
        "branch_id",
        "files",
        "avg_delay_days",
        "max_delay_days",
        "first_seq_no",
        "last_seq_no",
        F.size("missing_seq_nos").cast("bigint").alias("missing_files"),
        "missing_seq_nos",
    )
