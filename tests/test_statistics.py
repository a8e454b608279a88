"""Profiles, correlations and distributions on small built inputs and on
the ledger tables, against brute-force versions."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import distributions as D
from ledgerlens.operators import profile as P
from ledgerlens.plans import distributions as plan_dist
from ledgerlens.plans.reports import typed_ledger


def test_describe_text_compares_text_and_averages_numbers(spark):
    df = spark.createDataFrame([("9",), ("10",), ("x",)], "v string")
    (row,) = P.describe_text_columns(df, ["v"]).collect()
    assert row["count"] == 3 and row["mean"] == 9.5
    assert row["stddev"] == pytest.approx(0.707107, rel=1e-6)
    assert (row["min"], row["max"]) == ("10", "x")


def test_correlation_null_as_zero_and_skipped(spark):
    df = spark.createDataFrame([(1, 2), (2, 4), (3, 6), (4, None)], "x long, y long")
    (zero,) = P.correlation(df, "x", "y", "zero").collect()
    (skip,) = P.correlation(df, "x", "y", "skip").collect()
    assert zero["rows"] == 4 and zero["correlation"] == pytest.approx(-0.2)
    assert skip["pairs"] == 3 and skip["correlation"] == pytest.approx(1.0)


@pytest.mark.parametrize("values", [[(5, 1), (5, 2), (5, 3)], [(1, 1)], []])
def test_correlation_undefined_is_null(spark, values):
    df = spark.createDataFrame(values, "x long, y long")
    assert P.correlation(df, "x", "y", "zero").collect()[0]["correlation"] is None


def _box(spark, values):
    df = spark.createDataFrame([("a", float(v)) for v in values], "g string, v double")
    (row,) = D.box_stats(df, "g", "v").collect()
    return row


def test_box_stats_with_an_outlier(spark):
    row = _box(spark, [1, 2, 3, 4, 100])
    assert (row.q1, row.median, row.q3) == (2.0, 3.0, 4.0)
    assert (row.lower_whisker, row.upper_whisker, row.outliers) == (1.0, 4.0, 1)


def test_box_stats_whisker_clamped_to_box(spark):
    row = _box(spark, [1, 2, 3, 100])
    assert (row.q1, row.median, row.q3) == (1.75, 2.5, 27.25)
    assert (row.lower_whisker, row.upper_whisker, row.outliers) == (1.0, 27.25, 1)


def test_box_outliers_add_up_to_outlier_counts(spark, medium_dir):
    stats = plan_dist.count_box_by_location(spark, medium_dir)
    outliers = plan_dist.count_box_outliers(spark, medium_dir)
    per = {r[0]: r[1] for r in outliers.groupBy("location").count().collect()}
    for r in stats.collect():
        assert per.get(r.location, 0) == r.outliers


def _density_brute(xs, grid=100, cut=2.0):
    xs = np.asarray(xs, dtype=float)
    n, s = len(xs), xs.std(ddof=1)
    h = s * n ** (-0.2)
    lo, hi = xs.min() - cut * h, xs.max() + cut * h
    g = lo + np.arange(grid) * (hi - lo) / (grid - 1)
    dens = np.exp(-0.5 * ((g[:, None] - xs[None, :]) / h) ** 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
    return g, dens


def test_violin_density_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    a = [float(v) for v in rng.lognormal(10, 1, 300).round()]
    b = [5.0, 5.0, 6.0, 100.0]
    rows = [("a", v) for v in a] + [("b", v) for v in b] + [("one", 3.0), ("flat", 2.0), ("flat", 2.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = D.violin_density(df, "g", "v").collect()
    assert {r.g for r in got} == {"a", "b"}
    for name, xs in (("a", a), ("b", b)):
        mine = sorted((r.grid_index, r.grid_value, r.density, r.scaled_density) for r in got if r.g == name)
        g, dens = _density_brute(xs)
        assert [m[0] for m in mine] == list(range(100))
        assert np.allclose([m[1] for m in mine], g, rtol=1e-12)
        assert np.allclose([m[2] for m in mine], dens, rtol=1e-9, atol=1e-300)
        assert np.allclose([m[3] for m in mine], dens / dens.max(), rtol=1e-9)


def test_approx_quartiles_rank_within_one_percent(spark, medium_dir):
    got = {r.domain: r for r in plan_dist.value_quartiles_approx(spark, medium_dir).collect()}
    typed = typed_ledger(spark, medium_dir).where(F.col("domain").isNotNull() & F.col("value").isNotNull())
    values = {}
    for r in typed.select("domain", "value").collect():
        values.setdefault(r.domain, []).append(r.value)
    assert set(got) == set(values)
    for dom, xs in values.items():
        xs = sorted(xs)
        n = len(xs)
        assert got[dom].n == n
        for p, q in ((0.25, got[dom].q1), (0.5, got[dom].median), (0.75, got[dom].q3)):
            lo = xs.index(q) + 1
            hi = n - xs[::-1].index(q)
            target = math.ceil(p * n)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (dom, p)


def test_approx_distinct_days_within_ten_percent(spark, medium_dir):
    got = {r.location: r for r in plan_dist.location_distinct_days_approx(spark, medium_dir).collect()}
    typed = typed_ledger(spark, medium_dir)
    exact = typed.groupBy("location").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("txn_date").alias("days")
    )
    for r in exact.collect():
        mine = got[r.location]
        assert mine.lines == r.lines
        if r.days == 0:
            assert mine.approx_days == 0
        else:
            assert abs(mine.approx_days - r.days) <= 0.1 * r.days


def test_odd_copy_density_has_full_grids(spark, data_root):
    odd = os.path.join(data_root, "odd") if os.path.isdir(os.path.join(data_root, "odd")) else None
    if odd is None:
        pytest.skip("no odd copy of the tables")
    dens = plan_dist.location_value_density(spark, odd)
    counts = {r[1] for r in dens.groupBy("location").count().collect()}
    assert counts == {100}


def test_hot_group_box_and_density_match_brute_force(spark):
    # A made-up ledger where one city holds a third of the lines, spread
    # over many partitions.
    rng = np.random.default_rng(5)
    rows = [("hot", float(v)) for v in rng.integers(100, 2000, 3000)]
    for i in range(20):
        rows += [(f"c{i}", float(v)) for v in rng.integers(100, 2000, 300)]
    rows.append(("hot", 50000.0))
    df = spark.createDataFrame(rows, "g string, v double").repartition(16)
    box = {r.g: r for r in D.box_stats(df, "g", "v").collect()}
    hot = np.array([v for g, v in rows if g == "hot"])
    q1, med, q3 = np.percentile(hot, [25, 50, 75])
    assert (box["hot"].n, box["hot"].q1, box["hot"].median, box["hot"].q3) == (len(hot), q1, med, q3)
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    assert box["hot"].outliers == int(((hot < lo) | (hot > hi)).sum())
    dens = sorted((r.grid_index, r.density) for r in D.violin_density(df, "g", "v").collect() if r.g == "hot")
    _, want = _density_brute(hot)
    assert np.allclose([d for _, d in dens], want, rtol=1e-9, atol=1e-300)


def test_describe_defaults_to_columns_of_the_right_kind(spark):
    df = spark.createDataFrame([("1", 2, 3), ("x", 4, 5)], "t string, a long, b long")
    assert [r.column_name for r in P.describe_text_columns(df).collect()] == ["t"]
    assert [r.column_name for r in P.describe_columns(df).collect()] == ["a", "b"]


def test_box_outliers_without_extra_columns(spark):
    df = spark.createDataFrame([("a", float(v)) for v in [1, 2, 3, 4, 100]], "g string, v double")
    assert [tuple(r) for r in D.box_outliers(df, "g", "v").collect()] == [("a", 100.0, -1.0, 7.0)]
