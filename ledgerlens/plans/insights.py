"""The whole analysis run: profile the raw ledger, correlate value with
transaction count, and publish the seven reports.

The run reads the ledger twice, in two concurrent jobs.  The first read
computes every profile and the correlation in one aggregate; the second
builds the per (date, category, city) partial sums from which all seven
reports are derived.  Both intermediate results are written before they
are used, so each report reads a small table instead of repeating the
scan; the eleven published tables are then written concurrently.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.functions.parsing import lenient_int
from ledgerlens.operators import profile as P
from ledgerlens.operators import reports as R
from ledgerlens.operators.typing import type_ledger
from ledgerlens.session import scratch_path
from ledgerlens.sources.ledger import RAW_TEXT_COLUMNS, ledger_rows

PROFILES = ["table_shape", "schema_profile", "describe_raw_columns", "value_count_correlation"]
REPORTS = [
    "location_totals",
    "location_domain_totals",
    "domain_totals",
    "daily_domain_avg_value",
    "location_avg_value",
    "domain_priority",
    "location_avg_count",
]


def write_all(tables: dict[str, DataFrame], paths: dict[str, str], mode: str = "errorifexists") -> None:
    """Write several tables as concurrent Spark jobs; ``mode`` is Spark's save mode.

    The jobs are independent, so the scheduler can run their tasks side by
    side instead of leaving executors idle between small jobs; an error in
    any of them is raised here.
    """
    with ThreadPoolExecutor(max_workers=min(8, len(tables))) as pool:
        futures = [pool.submit(df.write.mode(mode).parquet, paths[name]) for name, df in tables.items()]
        for f in futures:
            f.result()


def publish_insights(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Compute the profile, the correlation and the seven reports of the
    ledger in ``data_dir`` and write each as a new Parquet table under
    ``out_dir``; return the table paths by name."""
    raw = ledger_rows(spark, data_dir)
    parts = {
        "table_shape": P.shape_part(raw),
        "schema_profile": P.schema_part(raw),
        "describe_raw_columns": P.describe_text_part(RAW_TEXT_COLUMNS),
        "value_count_correlation": P.correlation_part(
            lenient_int("value"), lenient_int("txn_count"), nulls="zero"
        ),
    }
    prepared = P.with_inputs(raw, list(parts.values()))
    inner = {
        "_profile_stats": prepared.agg(*[a for p in parts.values() for a in p.aggs]),
        "_grain": R.grain_totals(type_ledger(raw)),
    }
    inner_paths = {name: os.path.join(out_dir, name) for name in inner}
    write_all(inner, inner_paths)

    stats = spark.read.parquet(inner_paths["_profile_stats"])
    grain = spark.read.parquet(inner_paths["_grain"])
    outputs = {name: part.rows(stats).coalesce(1) for name, part in parts.items()}
    # Parquet keeps no row order, so reports are stored unsorted and sorted
    # by their readers (see report_order).
    outputs.update(R.reports_from_grain(grain, sort=False))
    paths = {name: os.path.join(out_dir, name) for name in outputs}
    write_all(outputs, paths)
    return paths


def ledger_insights_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole analysis into a fresh folder under the session's
    checkpoint folder and return the domain priority list it published."""
    paths = publish_insights(spark, data_dir, scratch_path(spark, "insights"))
    priority = spark.read.parquet(paths["domain_priority"])
    return priority.orderBy(*R.report_order("domain_priority"))
