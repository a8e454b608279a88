"""Positions over whole reports and top-k previews."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ledgerlens.operators import ordering as O


def test_number_rows_matches_sorted_order(spark):
    random.seed(3)
    rows = [(f"k{i:05d}", random.choice([None, 1.0, 2.5, 3.0, random.random()])) for i in range(5000)]
    df = spark.createDataFrame(rows, "key string, m double").repartition(7)
    out = O.rank_by_measure(df, "key", "m").collect()
    got = sorted((r.position, r.key) for r in out)
    want = sorted(rows, key=lambda r: (r[1] is not None, r[1] if r[1] is not None else 0.0, r[0]))
    assert [p for p, _ in got] == list(range(1, len(rows) + 1))
    assert [k for _, k in got] == [r[0] for r in want]


def test_preview_top_n_numbers_the_first_rows(spark):
    df = spark.createDataFrame([(i, i % 7) for i in range(100)], "a long, b long")
    order = [F.col("b").desc(), F.col("a").asc()]
    got = [(r.position, r.a) for r in O.preview_top_n(df, order, 5).orderBy("position").collect()]
    assert got == [(1, 6), (2, 13), (3, 20), (4, 27), (5, 34)]


def test_preview_with_fewer_rows_than_n(spark):
    df = spark.createDataFrame([(1,), (2,)], "a long")
    assert O.preview_top_n(df, [F.col("a")], 20).count() == 2


def test_bounded_subset_is_repeatable(spark):
    df = spark.createDataFrame([(i % 13, i) for i in range(300)], "a long, b long")
    first = [tuple(r) for r in O.bounded_subset(df.repartition(5), 10, ["a", "b"]).collect()]
    second = [tuple(r) for r in O.bounded_subset(df.repartition(3), 10, ["a", "b"]).collect()]
    assert first == second == sorted((i % 13, i) for i in range(300))[:10]
