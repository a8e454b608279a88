"""Run-after-run loading survives stops and does not depend on how files
are split among runs."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from ledgerlens.plans import incremental as I
from ledgerlens.plans.reports import daily_domain_avg_value, typed_ledger


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_load_resumes_after_a_stop_without_double_counting(spark, small_dir, scratch_dir):
    root = os.path.join(scratch_dir, "warehouse")
    assert I.load_run(spark, small_dir, root, max_files=1) == 1
    # A run that stops after writing its lines but before recording them.
    files = I.pending_files(spark, small_dir, root, I.TYPED_TABLE, 2)
    run = I.next_run(spark, root, I.TYPED_TABLE)
    stopped = os.path.join(root, I.TYPED_TABLE, f"run={run}", f"attempt=a{uuid.uuid4().hex}")
    I.new_lines(spark, small_dir, files).write.parquet(stopped)
    assert I.load_all(spark, small_dir, root, files_per_run=2) >= 1
    assert _rows(I.typed_ledger_table(spark, root)) == _rows(typed_ledger(spark, small_dir))
    assert os.path.isdir(stopped)


def test_report_upsert_equals_one_shot_for_any_run_size(spark, small_dir, scratch_dir):
    want = _rows(
        daily_domain_avg_value(spark, small_dir)
    )
    for size in (1, 3):
        root = os.path.join(scratch_dir, f"report_{size}")
        I.upsert_all(spark, small_dir, root, files_per_run=size)
        got = I.current_report(spark, root).select("txn_date", "domain", "avg_transaction_value")
        assert _rows(got) == want


def test_upsert_restates_only_touched_groups(spark, small_dir, scratch_dir):
    root = os.path.join(scratch_dir, "report")
    I.upsert_run(spark, small_dir, root, max_files=1)
    I.upsert_run(spark, small_dir, root, max_files=1)
    rows = I.committed_rows(spark, root, I.REPORT_TABLE)
    second = rows.where(F.col("run") == 2)
    files = I.committed_runs(spark, root, I.REPORT_TABLE).where(F.col("run") == 2).select("src_file")
    touched = (
        typed_ledger(spark, small_dir).join(files, "src_file", "left_semi")
        .select("txn_date", "domain").distinct()
    )
    assert second.count() == touched.count()


def test_report_merge_resumes_after_a_stop(spark, small_dir, scratch_dir):
    root = os.path.join(scratch_dir, "report_stop")
    assert I.upsert_run(spark, small_dir, root, max_files=1) == 1
    # A run that stops after writing restated groups but before recording
    # its files: its rows must not count.
    run = I.next_run(spark, root, I.REPORT_TABLE)
    stopped = os.path.join(root, I.REPORT_TABLE, f"run={run}", f"attempt=a{uuid.uuid4().hex}")
    bogus = spark.createDataFrame(
        [(None, "FUEL", 10**12, 1)], "txn_date date, domain string, total_value long, value_lines long"
    )
    bogus.write.parquet(stopped)
    I.upsert_all(spark, small_dir, root, files_per_run=2)
    got = I.current_report(spark, root).select("txn_date", "domain", "avg_transaction_value")
    assert _rows(got) == _rows(daily_domain_avg_value(spark, small_dir))


def test_report_is_read_from_the_last_whole_run(spark, small_dir, scratch_dir, monkeypatch):
    monkeypatch.setattr(I, "RUNS_PER_SNAPSHOT", 2)
    root = os.path.join(scratch_dir, "report_whole")
    assert I.upsert_all(spark, small_dir, root, files_per_run=1) >= 2
    want = _rows(daily_domain_avg_value(spark, small_dir))
    columns = ["txn_date", "domain", "avg_transaction_value"]
    assert _rows(I.current_report(spark, root).select(columns)) == want
    runs = I.committed_runs(spark, root, I.REPORT_TABLE)
    last = runs.where("whole").agg(F.max("run")).first()[0]
    assert last % 2 == 0
    rows = I.committed_rows(spark, root, I.REPORT_TABLE)
    before, whole = (set(map(tuple, part.select("txn_date", "domain").collect())) for part in (
        rows.where(F.col("run") < last), rows.where(F.col("run") == last)
    ))
    assert before <= whole


def test_a_backlog_needs_few_runs(spark, medium_dir, scratch_dir, monkeypatch):
    monkeypatch.setattr(I, "RUNS_PER_BACKLOG", 2)
    share = I.backlog_share(spark, medium_dir, least=1)
    root = os.path.join(scratch_dir, "backlog")
    assert I.load_all(spark, medium_dir, root, share) == 2
    assert I.upsert_all(spark, medium_dir, root, share) == 2
    assert _rows(I.typed_ledger_table(spark, root)) == _rows(typed_ledger(spark, medium_dir))
    assert I.backlog_share(spark, medium_dir, least=1000) == 1000
