"""Lasting changes of level in weekly series.

Each series is cut into levels so that the squared distances to the levels' means,
plus a price for every cut, are smallest.  The best cuts of each rest of a series
follow from those of shorter rests, so all ways to cut it are weighed in time that
grows with the square of its length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def level_finder() -> Callable[[list[int], int], list[int]]:
    """The function that cuts one series into levels of at least ``shortest``
    values; made here so that it travels to the executors."""

    def cuts(series: list[int], shortest: int) -> list[int]:
        import numpy as np

        n = len(series)
        if n < 2 * shortest:
            return []
        x = np.array(series, float)
        price = np.square(np.diff(x)).mean() * np.log(n)  # 2 v ln n, v half the mean
        x -= x.mean()
        sums, squares = np.cumsum([0, *x]), np.cumsum([0, *(x * x)])
        # Costs this close are equal but for rounding.
        slack = 1e-10 * (squares[-1] + price)

        def spread(start: int, stops: np.ndarray) -> np.ndarray:
            return squares[stops] - squares[start] - (sums[stops] - sums[start]) ** 2 / (stops - start)

        cost, number, after = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
        for start in range(n - shortest, -1, -1):
            stops = np.append(np.arange(start + shortest, n - shortest + 1), n)
            costs = spread(start, stops)
            costs[:-1] += price + cost[stops[:-1]]
            counts = np.append(number[stops[:-1]] + 1, 0)
            equal = costs <= costs.min() + slack
            best = np.flatnonzero(equal & (counts == counts[equal].min()))[0]
            cost[start], number[start], after[start] = costs[best], counts[best], stops[best]
        found, at = [], int(after[0])
        while at < n:
            found.append(at)
            at = int(after[at])
        return found

    return cuts


def level_shifts(weekly: DataFrame, shortest: int = 13) -> DataFrame:
    """The weeks in which a city and category's level changed for at least
    ``shortest`` weeks, with the means of the levels before and after.

    ``weekly`` has ``city_id``, ``city``, ``domain``, ``week`` and ``transactions``,
    one row per week with lines, and is read more than once.  A pair's other weeks
    since its first one count as 0, if any pair has lines then.  A cut costs
    2 v ln n, where n is the series' length and v half the mean squared change from
    one week to the next.  At equal cost fewer cuts win, then earlier ones.
    """
    # The calendar of the ledger, one date a week.
    weeks = weekly.agg(F.array_sort(F.collect_set("week"))).scalar()
    pair = ["city_id", "city", "domain"]
    spine = (
        weekly.groupBy(*pair)
        .agg(F.min("week").alias("first"))
        .select(*pair, "first", F.explode(weeks).alias("week"))
        .where("week >= first")
    )
    value = F.struct("week", F.coalesce("transactions", F.lit(0)).alias("transactions"))
    series = (
        spine.join(weekly, [*pair, "week"], "left")
        .groupBy(*pair)
        .agg(F.array_sort(F.collect_list(value)).alias("values"))
        .select(*pair, F.col("values.week").alias("weeks"), F.col("values.transactions").alias("series"))
    )
    find = level_finder()

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            found = [find(values, shortest) for values in batch.column("series").to_pylist()]
            yield batch.append_column("cuts", pa.array(found, pa.list_(pa.int32())))

    def level(start, stop):
        values = F.slice("series", start + 1, stop - start)
        return F.aggregate(values, F.lit(0.0), lambda total, value: total + value) / (stop - start)

    schema = ", ".join(f"{name} {kind}" for name, kind in series.dtypes)
    cut = series.mapInArrow(run, f"{schema}, cuts array<int>")
    ends = F.concat(F.array(F.lit(0)), F.col("cuts"), F.array(F.size("series")))
    at = F.col("number")
    return (
        cut.withColumn("ends", ends)
        .select("*", F.posexplode("cuts").alias("number", "cut"))
        .select(
            *pair,
            F.get("weeks", F.col("cut")).alias("week"),
            level(F.get("ends", at), F.col("cut")).alias("level_before"),
            level(F.col("cut"), F.get("ends", at + 2)).alias("level_after"),
        )
    )
