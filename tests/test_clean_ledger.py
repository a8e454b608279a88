"""Jobs on the clean ledger, with results worked out by hand.  Lines, cities and
branches are made up for the test."""

from __future__ import annotations

import datetime as dt
import os

from ledgerlens.operators import branches
from ledgerlens.operators import clean_ledger as C
from ledgerlens.operators import reports as R
from ledgerlens.plans.publishing import monthly_value_restatements, publish_clean_ledger


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_restatements_add_up_by_month_of_landing(spark):
    lines = [
        (dt.date(2022, 1, 5), "FUEL", dt.datetime(2022, 1, 9), 10),
        (dt.date(2022, 1, 31), "FUEL", dt.datetime(2022, 1, 31, 23), 5),
        (dt.date(2022, 1, 7), "FUEL", dt.datetime(2022, 3, 1), -4),
        (dt.date(2022, 2, 7), "FUEL", dt.datetime(2022, 3, 1), 1),
    ]
    df = spark.createDataFrame(lines, "txn_date date, domain string, landed_at timestamp_ntz, value long")
    jan, feb, mar = (dt.date(2022, month, 1) for month in (1, 2, 3))
    assert sorted(map(tuple, C.monthly_restatements(df).collect())) == [
        (jan, "FUEL", jan, 2, 15, 15),
        (jan, "FUEL", mar, 1, -4, 11),
        (feb, "FUEL", mar, 1, 1, 1),
    ]


def test_a_day_without_lines_is_an_outage_only_if_others_had_some(spark):
    # City 1 has 10 transactions every Monday but one; city 2 has some that day.
    # In the week before the last no city has lines.
    mondays = [dt.date(2022, 1, 3) + dt.timedelta(weeks=week) for week in range(12)]
    daily = [(1, "A", "FUEL", day, 10) for i, day in enumerate(mondays) if i not in (6, 10)]
    daily += [(2, "B", "FUEL", mondays[6], 7)]
    df = spark.createDataFrame(
        daily, "city_id long, city string, domain string, txn_date date, transactions long"
    )
    found = [tuple(r) for r in C.unusual_days(df).collect() if r.city_id == 1]
    assert found == [(1, "A", "FUEL", mondays[6], 0, 10.0, 10.0)]


def test_upload_delays(spark):
    def landed(day):
        return dt.datetime(2022, 1, day, 1)

    uploads = [("a", landed(3)), ("b", landed(9)), ("again", landed(20)), ("c", landed(1)), ("d", landed(2))]
    slips = [
        ("a", 1, 5, dt.date(2022, 1, 1)), ("b", 1, 8, dt.date(2022, 1, 8)),
        ("again", 1, 8, dt.date(2022, 1, 8)), ("lost", 1, 6, dt.date(2022, 1, 2)),
        ("c", 2, 1, None), ("d", 2, 2, None),
    ]
    got = branches.upload_delays(
        spark.createDataFrame(slips, "src_file string, branch_id long, seq_no long, business_date date"),
        spark.createDataFrame(uploads, "src_file string, landed_at timestamp_ntz"),
    )
    assert _rows(got) == [(1, 2, 1.5, 2, 5, 8, 2, [6, 7]), (2, 2, None, None, 1, 2, 0, [])]


def test_publishing_writes_what_is_kept_and_what_is_left_out(spark, small_dir, scratch_dir):
    paths = publish_clean_ledger(spark, small_dir, os.path.join(scratch_dir, "published"))
    kept, bad, resent = (
        spark.read.parquet(paths[name]) for name in ("clean_ledger", "quarantine", "resent_files")
    )
    key = ["src_file", "line_no"]
    every = spark.read.parquet(os.path.join(small_dir, "ledger_rows.parquet")).select(*key).distinct()
    assert kept.count() == kept.select(*key).distinct().count()
    left = every.join(kept, key, "left_anti").join(bad, key, "left_anti")
    assert left.join(resent, "src_file", "left_anti").count() == 0
    assert kept.join(bad, key, "left_semi").count() == 0
    totals = spark.read.parquet(paths["location_totals"])
    assert set(R.REPORT_ORDER) <= set(paths)
    assert totals.agg({"total_value": "sum"}).first() == kept.agg({"value": "sum"}).first()


def test_lines_are_moved_once_to_drop_repeats(spark, small_dir):
    plan = monthly_value_restatements(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    # The list of resent files comes to the lines.
    assert "SortMergeJoin" not in plan
