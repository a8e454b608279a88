"""The forecast against a brute-force fit, and city segments on profiles
with a known grouping.  Series and cities are made up for the test."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from ledgerlens.operators import forecast as FC


def _brute(series: pd.DataFrame, horizon, settle, trend_days):
    last = series.txn_date.max()
    cutoff = last - dt.timedelta(days=settle)
    out = {}
    for key, g in series.groupby(["city_id", "city", "clean_domain"]):
        g = g[g.txn_date <= cutoff]
        if g.empty:
            continue
        days = pd.date_range(g.txn_date.min(), cutoff, freq="D").date
        y = g.set_index("txn_date").y.reindex(days, fill_value=0).astype(float).to_numpy()
        t = np.array([(d - dt.date(1970, 1, 1)).days for d in days], dtype=float)
        b = np.polyfit(t, y, 1)[0] if len(days) > 1 else 0.0
        b *= len(days) ** 3 / (len(days) ** 3 + trend_days**3)
        a = y.mean() - b * t.mean()
        resid = y - (a + b * t)
        dow = np.array([(d.isoweekday() % 7) + 1 for d in days])
        effect = {w: resid[dow == w].mean() for w in set(dow)}
        for h in range(1, horizon + 1):
            d = last + dt.timedelta(days=h)
            td = (d - dt.date(1970, 1, 1)).days
            out[(*key, d)] = max(0.0, a + b * td + effect.get((d.isoweekday() % 7) + 1, 0.0))
    return out


def test_forecast_matches_brute_force(spark):
    rng = np.random.default_rng(11)
    start = dt.date(2023, 1, 1)
    rows = []
    for day in range(120):
        d = start + dt.timedelta(days=day)
        if rng.random() < 0.9:
            rows.append((1, "A", "FUEL", d, int(100 + day + 30 * (d.weekday() == 5) + rng.integers(0, 10))))
        if day > 100 and rng.random() < 0.5:
            rows.append((2, "B", "DINING", d, int(rng.integers(1, 50))))
    df = spark.createDataFrame(rows, "city_id long, city string, clean_domain string, txn_date date, y long")
    got = {
        (r.city_id, r.city, r.clean_domain, r.forecast_date): r.forecast_transactions
        for r in FC.fit_and_forecast(df, horizon=14, settle_days=3, trend_days=28).collect()
    }
    want = _brute(pd.DataFrame(rows, columns=["city_id", "city", "clean_domain", "txn_date", "y"]), 14, 3, 28)
    assert set(got) == set(want)
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-6, abs=1e-6)


def test_backtest_beats_flat_mean_on_a_trending_weekly_series(spark):
    start = dt.date(2023, 1, 1)
    rows = [
        (1, "A", "FUEL", start + dt.timedelta(days=d), 100 + 2 * d + (80 if (start + dt.timedelta(days=d)).weekday() == 5 else 0))
        for d in range(200)
    ]
    df = spark.createDataFrame(rows, "city_id long, city string, clean_domain string, txn_date date, y long")
    (row,) = FC.backtest(df, horizon=28, settle_days=7).collect()
    assert row.days == 28
    assert row.mae < 0.01 * row.baseline_mae


def test_backtest_counts_missing_days_as_zero(spark):
    start = dt.date(2023, 1, 1)
    rows = [(1, "A", "FUEL", start + dt.timedelta(days=d), 10) for d in range(0, 100, 2)]
    df = spark.createDataFrame(rows, "city_id long, city string, clean_domain string, txn_date date, y long")
    (row,) = FC.backtest(df, horizon=28, settle_days=7, trend_days=1000).collect()
    assert row.days == 28
    assert row.baseline_mae == pytest.approx(5.0, rel=0.05)


def test_backtest_scores_the_held_out_days_after_a_gap(spark):
    # The last five days of fitting have no lines; each held-out day has 10.
    start = dt.date(2023, 1, 1)
    rows = [(1, "A", "FUEL", start + dt.timedelta(days=d), 10) for d in range(100) if not 60 <= d < 65]
    df = spark.createDataFrame(rows, "city_id long, city string, clean_domain string, txn_date date, y long")
    (row,) = FC.backtest(df, horizon=28, settle_days=7).collect()
    assert row.days == 28
    assert row.baseline_mae == pytest.approx(10 - 600 / 65)
