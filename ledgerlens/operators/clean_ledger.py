"""Every usable ledger line once, and reports that need exactly that."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.parsing import clean_label
from ledgerlens.operators.labels import city_of_text
from ledgerlens.operators.reports import grain_totals
from ledgerlens.session import stored


def usable_lines(valid: DataFrame, resent: DataFrame) -> DataFrame:
    """One row per valid line, with its cleaned category code.

    ``valid`` holds typed lines that passed the checks; lines of the files in
    ``resent`` and repeated reads of a line are left out.
    """
    first_sent = valid.join(resent.select("src_file"), "src_file", "left_anti")
    # Moved first, so that lines are sorted once and not by the tasks that read them as well.
    dealt = first_sent.repartition("src_file", "line_no")
    return dealt.dropDuplicates(["src_file", "line_no"]).withColumn("domain", clean_label("domain"))


def known_places(texts: DataFrame, directory: DataFrame) -> DataFrame:
    """``city_id``, ``city`` and ``state`` of each different ``location`` of
    ``texts``, NULL where no single city matches; written as a table."""
    cities = city_of_text(texts, directory).join(
        directory.select("city_id", "state"), "city_id", "left"
    )
    return stored(cities, "city-texts")


def with_city(rows: DataFrame, directory: DataFrame) -> DataFrame:
    """``rows`` with the city and state that their ``location`` texts name.

    Only the distinct texts meet the directory.  ``rows`` is read twice, so it
    should be a written table.
    """
    return rows.join(known_places(rows, directory), "location", "left")


def city_grain(clean: DataFrame) -> DataFrame:
    """The sums of the clean ledger from which the seven reports are made, with
    directory cities as locations."""
    return grain_totals(clean.withColumn("location", F.col("city")))


def monthly_restatements(lines: DataFrame) -> DataFrame:
    """Per business month and category, what each month of landing added to
    the total value, and the total known when it ended."""
    landed = lines.groupBy(
        F.trunc("txn_date", "month").alias("month"),
        "domain",
        F.trunc("landed_at", "month").alias("landed_month"),
    ).agg(F.count("*").alias("lines"), F.sum("value").alias("added_value"))
    so_far = Window.partitionBy("month", "domain").orderBy("landed_month")
    return landed.withColumn("known_value", F.sum("added_value").over(so_far))


def unusual_days(daily: DataFrame) -> DataFrame:
    """Days on which a city and category's transactions lie outside the box-plot
    fences of its own days of that weekday.

    ``daily`` has ``city_id``, ``city``, ``domain``, ``txn_date`` and
    ``transactions``, one row per day with lines; it is read more than once.  A
    pair's other days since its first one count as 0, if any pair has lines
    then.
    """
    pair = ["city_id", "city", "domain"]
    # The calendar of the ledger, one date a day.
    days = daily.agg(F.collect_set("txn_date")).scalar()
    spine = (
        daily.groupBy(*pair)
        .agg(F.min("txn_date").alias("first_date"))
        .select(*pair, "first_date", F.explode(days).alias("txn_date"))
        .where("txn_date >= first_date")
    )
    filled = spine.join(daily, [*pair, "txn_date"], "left").select(
        *pair, "txn_date", F.coalesce("transactions", F.lit(0)).alias("transactions")
    )
    weekday = Window.partitionBy(*pair, F.dayofweek("txn_date"))
    box = filled.withColumn("box", F.percentile("transactions", [0.25, 0.75]).over(weekday))
    low, high = F.col("box")[0], F.col("box")[1]
    return box.select(
        *pair,
        "txn_date",
        "transactions",
        (low - 1.5 * (high - low)).alias("lower_fence"),
        (high + 1.5 * (high - low)).alias("upper_fence"),
    ).where("transactions < lower_fence OR transactions > upper_fence")


def growth_drivers(monthly: DataFrame) -> DataFrame:
    """Each city and category's change in value against the same month a year
    earlier, split into the part due to the number of transactions and the rest,
    which is due to their average amount.

    ``monthly`` has ``city_id``, ``city``, ``domain``, ``month``, ``value`` and
    ``transactions``, and is read more than once.  A month counts if any city has
    lines in it and in the same month a year earlier.  Without transactions in one
    of the two, all of the change is due to their number.
    """
    year_on = F.add_months("month", 12)
    before = [F.col(name).alias(f"{name}_before") for name in ("value", "transactions")]
    none = F.lit(0).cast("bigint")
    keys = ["city_id", "city", "domain"]
    both = monthly.select(*keys, "month", "value", "transactions", none.alias("value_before"), none.alias("transactions_before"))
    both = both.union(monthly.select(*keys, year_on, none, none, *before))
    months = monthly.select("month").distinct()
    counted = months.join(monthly.select(year_on.alias("month")).distinct(), "month", "left_semi")
    sums = ["value", "value_before", "transactions", "transactions_before"]
    change = F.col("value_change").cast("double")
    more = (F.col("transactions") - F.col("transactions_before")).cast("double")
    volume = F.when((F.col("transactions") == 0) | (F.col("transactions_before") == 0), change).otherwise(
        more * F.col("value_before") / F.nullif("transactions_before", F.lit(0))
    )
    return (
        both.join(counted, "month", "left_semi")
        .groupBy(*keys, "month")
        .agg(*[F.sum(name).alias(name) for name in sums])
        .withColumn("value_change", F.col("value") - F.col("value_before"))
        .withColumn("volume_effect", volume)
        .withColumn("amount_effect", change - F.col("volume_effect"))
    )


PLACES = {"all": [], "state": ["state"], "city": ["state", "city_id", "city"]}
PERIODS = {"all": [], "year": ["year"], "month": ["year", "month"]}


def subtotal_cube(daily: DataFrame) -> DataFrame:
    """Totals for every combination of place, category and period.

    ``daily`` has one row per ``city_id``, ``city``, ``state``, ``domain`` and
    ``txn_date``, with ``lines``, ``value`` and ``transactions``.  All groupings
    are made in one pass over it.
    """
    dated = daily.withColumns({"year": F.trunc("txn_date", "year"), "month": F.trunc("txn_date", "month")})
    sets = [
        [F.col(name) for name in [*place, *domain, *period]]
        for place in PLACES.values()
        for domain in ([], ["domain"])
        for period in PERIODS.values()
    ]
    keys = [*PLACES["city"], "domain", *PERIODS["month"]]

    def level(coarse: str, fine: str, name: str) -> Column:
        return F.when(F.grouping(coarse) == 1, "all").when(F.grouping(fine) == 1, coarse).otherwise(name)

    return (
        dated.groupingSets(sets, *[F.col(name) for name in keys])
        .agg(
            level("state", "city_id", "city").alias("place_level"),
            level("year", "month", "month").alias("period_level"),
            F.sum("lines").alias("lines"),
            F.sum("value").alias("total_value"),
            F.sum("transactions").alias("total_transactions"),
            F.count_distinct("txn_date").alias("active_days"),
        )
        .select(
            "place_level", "state", "city_id", "city", "domain", "period_level",
            F.coalesce("month", "year").alias("period"),
            "lines", "total_value", "total_transactions", "active_days",
        )
    )
