"""Cleaning of the free-text labels of the ledger.

City and category texts arrive in many spellings.  The jobs here map every
distinct raw text to a directory city or a known category code, and roll
the ledger up by the cleaned labels.  Lines are first aggregated by their
raw text, so only one row per distinct text (or text pair) meets the
mapping tables; the fact rows themselves are never joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.parsing import clean_label
from ledgerlens.functions.text import matching_form


def directory_forms(directory: DataFrame) -> DataFrame:
    """One row per (matching form, city) over each city's name and
    aliases."""
    labels = F.array_union(
        F.array(F.col("city")), F.coalesce(F.col("aliases"), F.array().cast("array<string>"))
    )
    spelled = directory.select("city_id", "city", F.explode(labels).alias("_label"))
    return (
        spelled.where(F.col("_label").isNotNull())
        .select("city_id", "city", matching_form(F.col("_label")).alias("_form"))
        .distinct()
    )


def attach_city(rows: DataFrame, directory: DataFrame) -> DataFrame:
    """``rows`` with the directory ``city_id`` and ``city`` that each row's
    ``location`` text names.

    A text names a city when its matching form (NFC, trimmed, lower case)
    equals the form of the city's name or of one of its aliases.  When no
    city or several cities match, or the text is NULL, ``city_id`` and
    ``city`` are NULL.  ``rows`` must hold no two equal rows (it is meant
    for aggregated rows, one per text or per text and key); the directory
    side is small and is joined once per row.
    """
    cols = rows.columns
    formed = rows.withColumn("_form", matching_form(F.col("location")))
    matched = formed.join(directory_forms(directory), "_form", "left")
    per = matched.groupBy(*cols).agg(
        F.count_distinct("city_id").alias("_k"),
        F.min(F.struct("city_id", "city")).alias("_c"),
    )
    single = F.col("_k") == 1
    return per.select(
        *cols,
        F.when(single, F.col("_c.city_id")).alias("city_id"),
        F.when(single, F.col("_c.city")).alias("city"),
    )


def city_of_text(texts: DataFrame, directory: DataFrame) -> DataFrame:
    """One row per distinct non-NULL ``location`` of ``texts`` with the
    city it names (see :func:`attach_city`)."""
    distinct = texts.where(F.col("location").isNotNull()).select("location").distinct()
    return attach_city(distinct, directory)


def location_label_map(raw: DataFrame, directory: DataFrame) -> DataFrame:
    """One row per distinct non-NULL location text: the directory city it
    names (see :func:`attach_city`) and how many lines carry it."""
    texts = (
        raw.where(F.col("location").isNotNull())
        .groupBy("location")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    return attach_city(texts, directory).select("location", "city_id", "city", "lines")


def domain_label_variants(raw: DataFrame, codes: DataFrame) -> DataFrame:
    """One row per distinct category text (NULL included): its cleaned
    code, whether the code is known, and how many lines carry it."""
    texts = raw.groupBy("domain").agg(F.count(F.lit(1)).alias("lines"))
    cleaned = texts.withColumn("clean_domain", clean_label(F.col("domain")))
    known = codes.select(F.col("domain").alias("_code")).distinct()
    joined = cleaned.join(known, cleaned["clean_domain"] == known["_code"], "left")
    return joined.select(
        "domain", "clean_domain", F.col("_code").isNotNull().alias("known"), "lines"
    )


def _line_totals(typed: DataFrame, keys: list[str]) -> DataFrame:
    return typed.groupBy(*keys).agg(
        F.sum("txn_count").alias("total_transactions"),
        F.sum("value").alias("total_value"),
        F.count("txn_count").alias("number_of_transactions"),
        F.count(F.lit(1)).alias("lines"),
    )


def clean_location_totals(typed: DataFrame, directory: DataFrame) -> DataFrame:
    """Totals per directory city; lines whose city text is NULL or names no
    single city form one NULL group."""
    joined = attach_city(_line_totals(typed, ["location"]), directory)
    return joined.groupBy("city_id", "city").agg(
        F.sum("total_transactions").alias("total_transactions"),
        F.sum("total_value").alias("total_value"),
        F.sum("number_of_transactions").cast("bigint").alias("number_of_transactions"),
        F.sum("lines").cast("bigint").alias("lines"),
    )


def state_domain_totals(typed: DataFrame, directory: DataFrame) -> DataFrame:
    """Totals per state and cleaned category code; lines of no single
    directory city, or of a city without a state, have a NULL state."""
    per_pair = attach_city(_line_totals(typed, ["location", "domain"]), directory)
    states = directory.select("city_id", "state")
    joined = per_pair.join(states, "city_id", "left").withColumn(
        "clean_domain", clean_label(F.col("domain"))
    )
    return joined.groupBy("state", "clean_domain").agg(
        F.sum("total_value").alias("total_value"),
        F.sum("total_transactions").alias("total_transactions"),
        F.sum("lines").cast("bigint").alias("lines"),
    )


def clean_domain_priority(typed: DataFrame, codes: DataFrame) -> DataFrame:
    """The priority list on cleaned category codes; unknown codes keep
    their own rows and ``known`` tells them apart."""
    per = typed.groupBy(clean_label(F.col("domain")).alias("clean_domain")).agg(
        F.sum("txn_count").alias("total_transactions"),
        F.sum("value").alias("total_value"),
    )
    known = codes.select(F.col("domain").alias("_code")).distinct()
    joined = per.join(known, per["clean_domain"] == known["_code"], "left")
    return joined.select(
        "clean_domain",
        F.col("_code").isNotNull().alias("known"),
        "total_transactions",
        "total_value",
    ).orderBy(F.col("total_transactions").desc_nulls_last(), F.col("clean_domain").asc_nulls_first())


def clean_daily_totals(typed: DataFrame, codes: DataFrame) -> DataFrame:
    """Per business day and cleaned category code: total value, total
    transactions and lines, with whether the code is known."""
    per = typed.groupBy("txn_date", clean_label(F.col("domain")).alias("clean_domain")).agg(
        F.sum("value").alias("total_value"),
        F.sum("txn_count").alias("total_transactions"),
        F.count(F.lit(1)).alias("lines"),
    )
    known = codes.select(F.col("domain").alias("_code")).distinct()
    joined = per.join(known, per["clean_domain"] == known["_code"], "left")
    return joined.select(
        "txn_date",
        "clean_domain",
        F.col("_code").isNotNull().alias("known"),
        "total_value",
        "total_transactions",
        "lines",
    )
