"""Level changes against every way to cut a series.  The series are made up for the
test."""

from __future__ import annotations

import datetime as dt
import random
from fractions import Fraction
from itertools import combinations
from math import log

from ledgerlens.operators.levels import level_finder, level_shifts


def _best_cuts(series, shortest):
    n = len(series)
    if n < 2 * shortest:
        return []
    price = Fraction(sum((b - a) ** 2 for a, b in zip(series, series[1:])), n - 1) * Fraction(log(n))

    def cost(cuts):
        bounds = [0, *cuts, n]
        total = price * len(cuts)
        for start, stop in zip(bounds, bounds[1:]):
            level = series[start:stop]
            total += sum(x * x for x in level) - Fraction(sum(level) ** 2, len(level))
        return total, len(cuts), cuts

    ways = [
        cuts
        for number in range(n // shortest)
        for cuts in combinations(range(shortest, n - shortest + 1), number)
        if all(b - a >= shortest for a, b in zip(cuts, cuts[1:]))
    ]
    return list(min(map(cost, ways))[2])


def test_cuts_are_the_cheapest():
    draw = random.Random(4)
    find = level_finder()
    some = 0
    for _ in range(300):
        level, series = 0, []
        for _ in range(draw.randint(1, 12)):
            level = draw.choice([level, level, level, draw.randint(0, 40)])
            series.append(level + draw.randint(0, 2))
        want = _best_cuts(series, 2)
        some += bool(want)
        assert find(series, 2) == want, series
    assert some > 50
    # Equal costs: a flat series has no cut, a symmetric one the earlier.
    assert find([7] * 30, 2) == []
    assert find([0, 0, 9, 9, 0, 0, 0, 0], 2) == _best_cuts([0, 0, 9, 9, 0, 0, 0, 0], 2)


def test_shifts_of_weekly_transactions(spark):
    mondays = [dt.date(2022, 1, 3) + dt.timedelta(weeks=week) for week in range(40)]
    # City 1 falls from 100 to nothing after 15 weeks, city 2 keeps its level.
    rows = [(1, "A", "FUEL", monday, 100) for monday in mondays[:15]]
    rows += [(2, "B", "FUEL", monday, 50) for monday in mondays if monday != mondays[20]]
    rows += [(2, "B", "RENT", monday, 50) for monday in mondays[-20:]]
    df = spark.createDataFrame(rows, "city_id long, city string, domain string, week date, transactions long")
    assert [tuple(r) for r in level_shifts(df).collect()] == [
        (1, "A", "FUEL", mondays[15], 100.0, 0.0)
    ]
    assert level_shifts(df.limit(0)).count() == 0
