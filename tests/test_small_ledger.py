"""The seven reports on a seven-line ledger read from CSV, checked by hand.

The ledger is made up for the test; it covers NULL keys, junk, a fraction,
a date in another layout, two years and ties.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import labels as L
from ledgerlens.operators import reports as R
from ledgerlens.operators import trends as T
from ledgerlens.operators.typing import type_ledger
from ledgerlens.sources.ledger import csv_scan

SMALL_LEDGER = """Date,Domain,Location,Value,Transaction_count
2022-01-01,RETAIL,North,100,10
2022-01-01,RETAIL,North,300,20
2022-01-01,MEDICAL,North,200,
2022-01-02,RETAIL,South,50.9,5
2022-01-02,MEDICAL,South,n/a,15
1/2/2022,MEDICAL,South,550,20
2023-03-05,PUBLIC,,90,n/a
"""

# The same lines with the columns in another order and lower-case names.
REORDERED = """location,value,date,transaction_count,domain
North,100,2022-01-01,10,RETAIL
"""


@pytest.fixture(scope="module")
def typed(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("ledger")
    (folder / "upload_1.csv").write_text(SMALL_LEDGER)
    raw = csv_scan(spark, str(folder))
    return type_ledger(
        raw.withColumn("line_no", F.lit(None).cast("bigint")).withColumn(
            "landed_at", F.lit(None).cast("timestamp_ntz")
        )
    ).cache()


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_csv_scan_binds_columns_by_header_name(spark, tmp_path):
    (tmp_path / "f.csv").write_text(REORDERED)
    got = rows(csv_scan(spark, str(tmp_path)))
    assert got == [("f.csv", "2022-01-01", "RETAIL", "North", "100", "10")]


def test_location_totals(typed):
    assert rows(R.location_totals(typed)) == [
        ("North", 30, 600, 2), ("South", 40, 600, 3), (None, None, 90, 0)
    ]


def test_location_domain_totals(typed):
    assert rows(R.location_domain_totals(typed)) == [
        ("South", "MEDICAL", 550), ("South", "RETAIL", 50), ("North", "RETAIL", 400),
        ("North", "MEDICAL", 200), (None, "PUBLIC", 90),
    ]


def test_domain_totals(typed):
    assert rows(R.domain_totals(typed)) == [("MEDICAL", 750, 2), ("RETAIL", 450, 3), ("PUBLIC", 90, 0)]


def test_daily_domain_avg_value(typed):
    assert rows(R.daily_domain_avg_value(typed)) == [
        (None, "MEDICAL", 550.0), (dt.date(2022, 1, 1), "MEDICAL", 200.0),
        (dt.date(2022, 1, 1), "RETAIL", 200.0), (dt.date(2022, 1, 2), "MEDICAL", None),
        (dt.date(2022, 1, 2), "RETAIL", 50.0), (dt.date(2023, 3, 5), "PUBLIC", 90.0),
    ]


def test_location_avg_value(typed):
    assert rows(R.location_avg_value(typed)) == [(None, 90.0), ("North", 200.0), ("South", 300.0)]


def test_domain_priority(typed):
    assert rows(R.domain_priority(typed)) == [("MEDICAL", 35, 750), ("RETAIL", 35, 450), ("PUBLIC", None, 90)]


def test_location_avg_count(typed):
    got = rows(R.location_avg_count(typed))
    assert got[:2] == [(None, None), ("North", 15.0)]
    assert got[2][0] == "South" and got[2][1] == pytest.approx(13.333333, rel=1e-6)


def test_daily_and_monthly_totals(typed):
    assert set(rows(R.daily_totals(typed))) == {
        (dt.date(2022, 1, 1), 600, 30, 3), (dt.date(2022, 1, 2), 50, 20, 2),
        (dt.date(2023, 3, 5), 90, None, 1), (None, 550, 20, 1),
    }
    assert set(rows(R.monthly_domain_totals(typed))) == {
        (2022, 1, "RETAIL", 450, 35, 3), (2022, 1, "MEDICAL", 200, 15, 2),
        (2023, 3, "PUBLIC", 90, None, 1), (None, None, "MEDICAL", 550, 20, 1),
    }
    assert set(rows(R.location_monthly_totals(typed))) == {
        (2022, 1, "North", 600, 30, 3), (2022, 1, "South", 50, 20, 2),
        (2023, 3, None, 90, None, 1), (None, None, "South", 550, 20, 1),
    }


def test_daily_transactions_and_trend(typed):
    daily = R.location_avg_daily_transactions(typed)
    assert set(rows(daily.select("location", "days", "avg_daily_transactions"))) == {
        ("North", 1, 30.0), ("South", 1, 20.0)
    }
    assert set(rows(T.value_trend(typed))) == {
        ("RETAIL", 2, 225.0, -350.0), ("MEDICAL", 1, 200.0, None), ("PUBLIC", 1, 90.0, None)
    }


def test_totals_on_cleaned_labels(spark, typed):
    directory = spark.createDataFrame(
        [(1, " NORTH", "Hills", ["N"]), (2, "Southtown", None, ["south"])],
        "city_id long, city string, state string, aliases array<string>",
    )
    assert set(rows(L.clean_location_totals(typed, directory))) == {
        (1, " NORTH", 30, 600, 2, 3), (2, "Southtown", 40, 600, 3, 3), (None, None, None, 90, 0, 1)
    }
    assert set(rows(L.state_domain_totals(typed, directory))) == {
        ("Hills", "RETAIL", 400, 30, 2), ("Hills", "MEDICAL", 200, None, 1),
        (None, "RETAIL", 50, 5, 1), (None, "MEDICAL", 550, 35, 2), (None, "PUBLIC", 90, None, 1),
    }
    codes = spark.createDataFrame([("RETAIL",), ("MEDICAL",)], "domain string")
    assert rows(L.clean_domain_priority(typed, codes)) == [
        ("MEDICAL", True, 35, 750), ("RETAIL", True, 35, 450), ("PUBLIC", False, None, 90)
    ]


def test_grain_reports_equal_direct_reports(typed):
    from_grain = R.reports_from_grain(R.grain_totals(typed))
    direct = {
        "location_totals": R.location_totals, "location_domain_totals": R.location_domain_totals,
        "domain_totals": R.domain_totals, "daily_domain_avg_value": R.daily_domain_avg_value,
        "location_avg_value": R.location_avg_value, "domain_priority": R.domain_priority,
        "location_avg_count": R.location_avg_count,
    }
    for name, report in direct.items():
        assert rows(from_grain[name]) == rows(report(typed)), name


def test_totals_agree_across_reports(typed):
    got = {r[0]: (r[1], r[2]) for r in R.report_totals_reconciliation(typed).collect()}
    assert {v[0] for v in got.values()} == {1290}
    assert got["location_totals"][1] == got["domain_priority"][1] == 70


def test_repartitioning_changes_nothing(typed):
    assert sorted(rows(R.domain_priority(typed.repartition(3))), key=str) == sorted(
        rows(R.domain_priority(typed)), key=str
    )


def test_reading_the_folder_twice_counts_twice(spark, tmp_path):
    (tmp_path / "a.csv").write_text(SMALL_LEDGER)
    (tmp_path / "b.csv").write_text(SMALL_LEDGER)
    raw = csv_scan(spark, str(tmp_path))
    assert raw.count() == 14
    assert sorted(r[0] for r in raw.select("src_file").distinct().collect()) == ["a.csv", "b.csv"]
    assert os.path.exists(tmp_path / "a.csv")


def test_csv_scan_binds_each_file_by_its_own_header(spark, tmp_path):
    # Two made-up uploads with different column orders and header spellings.
    (tmp_path / "src_file=first.csv").mkdir()
    (tmp_path / "src_file=first.csv" / "part-0.csv").write_text(
        "Date,Domain,Location,Value,Transaction_count\n2022-01-01,FUEL, North ,10,5\n2022-01-02,,South,\"\",7\n"
    )
    (tmp_path / "second.csv").write_text(
        "location,VALUE,date,txn_count,domain\nEast,99.5,2022-01-03,n/a,DINING\n"
    )
    got = sorted(tuple(r) for r in csv_scan(spark, str(tmp_path)).collect())
    assert got == [
        ("first.csv", "2022-01-01", "FUEL", " North ", "10", "5"),
        ("first.csv", "2022-01-02", None, "South", None, "7"),
        ("second.csv", "2022-01-03", "DINING", "East", "99.5", "n/a"),
    ]


def test_csv_scan_binds_lines_of_a_file_split_across_tasks(spark, tmp_path):
    # A made-up upload large enough to be read in several splits; only the
    # first split holds the header line.
    lines = ["Location,Value,Date,Transaction_count,Domain"]
    lines += [f"City{i % 7},{i},2022-01-{1 + i % 28:02d},{i % 13},FUEL" for i in range(3000)]
    (tmp_path / "big.csv").write_text("\n".join(lines) + "\n")
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "8192")
    try:
        df = csv_scan(spark, str(tmp_path))
        assert df.rdd.getNumPartitions() > 1
        got = df.collect()
    finally:
        spark.conf.set(key, before)
    assert len(got) == 3000
    assert all(r.domain == "FUEL" and r.location.startswith("City") for r in got)
    assert sorted(int(r.value) for r in got) == list(range(3000))


def test_csv_scan_keeps_every_line_whatever_the_header(spark, tmp_path):
    # Made-up uploads with unusual headers and names.
    files = {
        "p+q.csv": "Branch,Date,Domain,Location,Value,Transaction_count\n7,d1,A,x,1,2\n",
        "with space.csv": "Value,Date,Domain,Location\n5,d2,B,y\n",
        "50%.csv": "\ufeffdate, Domain, Location, Value, Count\nd3,C,z,6,7\n",
        "twice.csv": "Date,Domain,Location,Value,Txn_Count\nd4,D,u,8,9\n"
        "Date,Domain,Location,Value,Txn_Count\nd5,E,v,1,2\n",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text, encoding="utf-8")
    assert sorted(map(tuple, csv_scan(spark, str(tmp_path)).collect())) == [
        ("50%.csv", "d3", "C", "z", "6", None),
        ("p+q.csv", "d1", "A", "x", "1", "2"),
        ("twice.csv", "Date", "Domain", "Location", "Value", "Txn_Count"),
        ("twice.csv", "d4", "D", "u", "8", "9"),
        ("twice.csv", "d5", "E", "v", "1", "2"),
        ("with space.csv", "d2", "B", "y", "5", None),
    ]


def test_csv_scan_reads_headers_by_the_rules_of_data(spark, tmp_path):
    # Made-up uploads: blank lines first, commas and quotes in quoted names, a
    # name twice, and files without data.
    files = {
        "blank.csv": "\n  \nDate,Value\n\nd1,5\nDate,Value\n",
        "quoted.csv": '"Branch, city",Date,"say ""Value""",Value\n"Pune, west",d2,"x,y","7,5"\n',
        "marked.csv": '\ufeff"Date","Value"\nd3,"a ""b"""\n',
        "same.csv": "Date,Value,Value\nd4,1,2\n",
        "header.csv": "Date,Value",
        "empty.csv": "",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text, encoding="utf-8")
    got = csv_scan(spark, str(tmp_path)).select("src_file", "txn_date", "value").collect()
    assert sorted(map(tuple, got)) == [
        ("blank.csv", "Date", "Value"),
        ("blank.csv", "d1", "5"),
        ("marked.csv", "d3", 'a "b"'),
        ("quoted.csv", "d2", "7,5"),
        ("same.csv", "d4", "1"),
    ]


def test_csv_scan_parses_each_line_once(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Date,Domain,Location,Value,Transaction_count\n2022-01-05,FUEL,A,1,2\n")
    plan = csv_scan(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_csv(") == 1
