"""Report shaping and the small typing helpers.

Inputs are a short priority list and the average counts of a few towns; the
expected sizes follow from them."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import ordering as O
from ledgerlens.operators import series as S
from ledgerlens.operators import typing as T

# A made-up priority list: transactions and value.
PRIORITY = [("GROCERY", 900, 4000), ("TRAVEL", 800, 5000), ("FUEL", 700, 3000)]

# Made-up average transactions per bundle.
AVG_COUNT = [("Easton", 12.5), ("Norwick", 40.0), ("Westby", 12.0), ("Sutley", 33.3)]


@pytest.fixture()
def priority(spark):
    return spark.createDataFrame(PRIORITY, "domain string, total_transactions long, total_value long")


def test_scale_to_max(spark, priority):
    got = {r.domain: r.bubble_size for r in S.scale_to_max(priority, "total_value", out="bubble_size").collect()}
    assert got == pytest.approx({"GROCERY": 800.0, "TRAVEL": 1000.0, "FUEL": 600.0})


def test_bubble_sizes(spark, priority):
    scaled = S.scale_to_max(priority, "total_value", out="bubble_size")
    got = {r.domain: r.marker_size for r in S.bubble_sizes(scaled, "bubble_size", out="marker_size").collect()}
    assert got == pytest.approx({"GROCERY": 550.0, "TRAVEL": 1000.0, "FUEL": 100.0})


def test_scaling_edge_cases(spark):
    df = spark.createDataFrame([("a", 0), ("b", 0), ("c", None)], "k string, v long")
    assert [r.s for r in S.scale_to_max(df, "v", out="s").orderBy("k").collect()] == [None, None, None]
    same = spark.createDataFrame([("a", 5.0), ("b", 5.0), ("c", None)], "k string, v double")
    assert [r.m for r in S.bubble_sizes(same, "v", out="m").orderBy("k").collect()] == [100.0, 100.0, None]


def test_dual_measure_series_in_priority_order(spark, priority):
    order = [F.col("total_transactions").desc(), F.col("domain").asc()]
    out = S.dual_measure_series(priority, "domain", ["total_transactions", "total_value"], order)
    rows = {(r.domain, r.measure): (r.position, r.amount) for r in out.collect()}
    assert len(rows) == 6
    assert rows[("GROCERY", "total_value")] == (1, 4000)
    assert rows[("FUEL", "total_transactions")] == (3, 700)


def test_rank_by_measure_dot_plot(spark):
    df = spark.createDataFrame(AVG_COUNT, "location string, avg_transaction_count double")
    got = [r.location for r in O.rank_by_measure(df, "location", "avg_transaction_count").orderBy("position").collect()]
    assert got == ["Westby", "Easton", "Sutley", "Norwick"]


def test_sort_report_direction_and_ties(spark):
    df = spark.createDataFrame([("b", "x", 1), ("a", "y", 1), ("a", "x", 2), (None, "z", 3)], "l string, d string, v long")
    got = [tuple(r) for r in O.sort_report(df, ["l", "v"], ascending=False, tie_break=["d"]).collect()]
    assert got == [("b", "x", 1), ("a", "x", 2), ("a", "y", 1), (None, "z", 3)]


def test_grouped_matrix_and_slice(spark):
    rows = [
        (dt.date(2022, 1, 1), "BROKERAGE", 10), (dt.date(2022, 1, 1), "BROKERAGE", 20),
        (dt.date(2022, 1, 2), "HEALTHCARE", 7), (dt.date(2022, 1, 2), "brokerage", 99),
        (dt.date(2022, 1, 5), "BROKERAGE", 1), (dt.date(2022, 1, 3), "HEALTHCARE", None),
    ]
    df = spark.createDataFrame(rows, "txn_date date, domain string, value long")
    sliced = S.slice_report(df, "2022-01-01", "2022-01-03", ["BROKERAGE", "HEALTHCARE"])
    wide = S.grouped_matrix(sliced, "txn_date", "domain", "value", {"BROKERAGE": "brokerage", "HEALTHCARE": "healthcare"})
    assert sorted(tuple(r) for r in wide.collect()) == [
        (dt.date(2022, 1, 1), 15.0, None), (dt.date(2022, 1, 2), None, 7.0)
    ]


def test_series_mean_leaves_out_null_keys(spark):
    df = spark.createDataFrame([(1, "a", 2.0), (1, "a", 4.0), (None, "a", 1.0), (1, None, 1.0), (1, "a", None)], "x long, h string, y double")
    assert [tuple(r) for r in S.series_mean(df, "x", "y", "h").collect()] == [(1, "a", 3.0, 2)]


def test_typing_helpers(spark):
    df = spark.createDataFrame([("2022-03-04", " 12.5 ", "1e3"), ("junk", "x", None)], "d string, a string, b string")
    typed = T.calendar_parts(T.parse_date(df, "d"), "d")
    assert [(r.year, r.month) for r in typed.collect()] == [(2022, 3), (None, None)]
    nums = T.coerce_numeric(df, ["a", "b"])
    assert [(r.a, r.b) for r in nums.collect()] == [(12.5, 1000.0), (None, None)]
    assert T.drop_missing(nums, ["a"]).count() == 1
    ints = T.lenient_int_cast(df, ["a"])
    assert [r.a for r in ints.collect()] == [12, None]
    ts = T.parse_timestamp(spark.createDataFrame([("2022-01-02",)], "d string"), "d").collect()[0].d
    assert ts == dt.datetime(2022, 1, 2)


def test_drop_missing_drops_nan(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "v double")
    assert T.drop_missing(df, ["v"]).count() == 1
