"""The whole run publishes the same reports as the single jobs, and report
plans stay inside the JVM."""

from __future__ import annotations

import os

import pytest

from ledgerlens.operators import reports as R
from ledgerlens.plans import insights
from ledgerlens.plans import reports as jobs
from ledgerlens.plans.reports import typed_ledger
from ledgerlens.plans.profiling import describe_raw_columns, schema_profile, table_shape, value_count_correlation

from helpers import rows_match


def test_published_run_equals_single_jobs(spark, small_dir, scratch_dir):
    paths = insights.publish_insights(spark, small_dir, os.path.join(scratch_dir, "run"))
    singles = {
        "table_shape": table_shape, "schema_profile": schema_profile,
        "describe_raw_columns": describe_raw_columns, "value_count_correlation": value_count_correlation,
    }
    for name in insights.REPORTS:
        singles[name] = getattr(jobs, name)
    assert set(paths) == set(singles)
    for name, job in singles.items():
        got = [tuple(r) for r in spark.read.parquet(paths[name]).select(*job(spark, small_dir).columns).collect()]
        want = [tuple(r) for r in job(spark, small_dir).collect()]
        assert rows_match(got, want, rel=1e-9) is None, name


@pytest.mark.parametrize("name", insights.REPORTS)
def test_report_plans_have_no_python_and_one_scan(spark, small_dir, name):
    plan = getattr(jobs, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
    assert plan.count("FileScan parquet") == 1


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = R.domain_priority(typed_ledger(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<domain:string,value:string,txn_count:string>" in plan


def test_written_typed_ledger_round_trips(spark, small_dir, scratch_dir):
    path = os.path.join(scratch_dir, "typed")
    back = jobs.write_typed_ledger(spark, small_dir, path, tasks_per_month=4)
    want = [tuple(r) for r in typed_ledger(spark, small_dir).collect()]
    got = [tuple(r) for r in back.collect()]
    assert rows_match(got, want) is None
    assert any(name.startswith("year=") for name in os.listdir(path))


def test_reports_on_the_written_typed_table_equal_reports_on_raw_text(spark, small_dir, scratch_dir):
    typed_table = jobs.write_typed_ledger(spark, small_dir, os.path.join(scratch_dir, "typed"), 2)
    raw_typed = typed_ledger(spark, small_dir)
    for report in (R.domain_priority, R.location_totals, R.daily_domain_avg_value):
        got = [tuple(r) for r in report(typed_table).collect()]
        want = [tuple(r) for r in report(raw_typed).collect()]
        assert got == want, report.__name__
