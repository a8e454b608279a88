"""Edge semantics of the reports on small lines built in the test:
calendar gaps, ties, zero totals and NULL groups."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerlens.operators import reports as R
from ledgerlens.operators import trends as T

TYPED = (
    "src_file string, line_no long, landed_at timestamp_ntz, txn_date date, year int, month int, "
    "domain string, location string, value long, txn_count long"
)
T0 = dt.datetime(2024, 1, 1)


def _typed(spark, rows):
    full = []
    for i, (d, dom, loc, v, c) in enumerate(rows):
        full.append(("f", i + 2, T0, d, d.year if d else None, d.month if d else None, dom, loc, v, c))
    return spark.createDataFrame(full, TYPED)


def test_monthly_growth_does_not_bridge_gaps(spark):
    D = dt.date
    rows = [
        (D(2022, 11, 5), "A", "x", 100, 1), (D(2022, 12, 5), "A", "x", 200, 1),
        (D(2023, 1, 5), "A", "x", 300, 1), (D(2023, 3, 5), "A", "x", 50, 1),
        (D(2023, 4, 5), "A", "x", 60, 1), (D(2023, 5, 5), "B", "x", 0, 1),
        (D(2023, 6, 5), "B", "x", 10, 1), (D(2023, 7, 5), "A", "x", None, 1),
        (None, "A", "x", 5, 1),
    ]
    got = {(r.domain, r.year, r.month): (r.total_value, r.prev_total_value, r.growth)
           for r in T.monthly_growth(_typed(spark, rows)).collect()}
    assert got[("A", 2022, 11)] == (100, None, None)
    assert got[("A", 2022, 12)] == (200, 100, 1.0)
    assert got[("A", 2023, 1)] == (300, 200, 0.5)
    assert got[("A", 2023, 3)] == (50, None, None)
    assert got[("A", 2023, 4)][:2] == (60, 50) and got[("A", 2023, 4)][2] == pytest.approx(0.2)
    assert got[("B", 2023, 6)] == (10, 0, None)
    assert ("A", 2023, 7) not in got and len(got) == 7


def test_rolling_seven_days_counts_calendar_days(spark):
    D = dt.date
    rows = [(D(2023, 1, 1), "A", "x", 1, 1), (D(2023, 1, 7), "A", "x", 2, 1),
            (D(2023, 1, 8), "A", "x", 4, 1), (D(2023, 1, 20), "A", "x", 8, 1),
            (D(2023, 1, 8), "A", "y", 16, 1)]
    got = {r.txn_date.day: (r.day_value, r.value_7day) for r in T.rolling_value(_typed(spark, rows)).collect()}
    assert got == {1: (1, 1), 7: (2, 3), 8: (20, 22), 20: (8, 8)}


def test_rank_ties_share_and_skip(spark):
    D = dt.date(2023, 1, 1)
    rows = [(D, "a", "X", 10, 1), (D, "b", "X", 10, 1), (D, "c", "X", 5, 1), (D, "d", "X", None, 1),
            (D, "a", None, 3, 1)]
    got = {(r.location, r.domain): r.rank_in_location for r in R.location_domain_rank(_typed(spark, rows)).collect()}
    assert got == {("X", "a"): 1, ("X", "b"): 1, ("X", "c"): 3, ("X", "d"): None, (None, "a"): 1}


def test_top_locations_break_ties_by_name(spark):
    D = dt.date(2023, 1, 1)
    rows = [(D, "A", loc, v, 1) for loc, v in [("b", 10), ("a", 10), ("c", 10), ("d", 99), ("e", None)]]
    rows.append((D, None, "z", 1000, 1))
    got = [(r.position, r.location) for r in R.top_locations_per_domain(_typed(spark, rows)).orderBy("position").collect()]
    assert got == [(1, "d"), (2, "a"), (3, "b")]


def test_shares_add_up_and_zero_totals_give_null(spark):
    D = dt.date(2023, 1, 1)
    rows = [(D, "A", "x", 10, 3), (D, "A", "y", -10, 1), (D, "B", "y", 5, None), (D, "B", None, 7, 4)]
    shares = {r.location: r.share for r in R.location_volume_share(_typed(spark, rows)).collect()}
    assert sum(v for v in shares.values() if v is not None) == pytest.approx(1.0)
    mix = {(r.location, r.domain): r.share_of_location for r in R.domain_share_by_location(_typed(spark, rows)).collect()}
    assert mix[("x", "A")] == 1.0
    # City y totals -5, so a reversal-heavy mix gives shares outside [0, 1].
    assert mix[("y", "A")] == pytest.approx(2.0) and mix[("y", "B")] == pytest.approx(-1.0)
    zero = [(D, "A", "x", 10, 0), (D, "B", "x", None, 5), (D, "C", "x", 3, None)]
    ticket = {r.domain: (r.total_value, r.total_transactions, r.avg_ticket) for r in R.domain_avg_ticket(_typed(spark, zero)).collect()}
    assert ticket == {"A": (10, 0, None), "B": (None, None, None), "C": (None, None, None)}
