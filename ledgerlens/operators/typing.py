"""Typing of raw ledger lines.

A raw line carries five texts.  Typing reads the business date, derives its
calendar year and month, and reads the amount and transaction count as
integers, keeping the category and city labels exactly as written.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.parsing import (
    lenient_double,
    lenient_int,
    parse_date_with_format,
    parse_ledger_date,
)

TYPED_COLUMNS = [
    "src_file",
    "line_no",
    "landed_at",
    "txn_date",
    "year",
    "month",
    "domain",
    "location",
    "value",
    "txn_count",
]


def type_ledger(raw: DataFrame, int_type: str = "bigint") -> DataFrame:
    """Type every raw ledger line; one output row per input row.

    ``txn_date`` becomes a date (NULL when unreadable), ``year`` and
    ``month`` come from it, ``value`` and ``txn_count`` become integers with
    fractions cut toward zero (NULL when unreadable or out of range).
    ``src_file``, ``line_no``, ``landed_at``, ``domain`` and ``location``
    are copied unchanged.  Spark prunes whatever a later step does not use,
    so a report on two columns parses only those two.
    """
    d = parse_ledger_date("txn_date")
    return raw.select(
        "src_file",
        "line_no",
        "landed_at",
        d.alias("txn_date"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        "domain",
        "location",
        lenient_int("value", int_type).alias("value"),
        lenient_int("txn_count", int_type).alias("txn_count"),
    )


def calendar_parts(df: DataFrame, col: str = "txn_date") -> DataFrame:
    """Append ``year`` and ``month`` (1-12) of a date column."""
    c = F.col(col)
    return df.withColumns({"year": F.year(c), "month": F.month(c)})


def lenient_int_cast(
    df: DataFrame, cols: Iterable[str], dtype: str = "bigint"
) -> DataFrame:
    """Replace text columns with integers read by :func:`lenient_int`."""
    return df.withColumns({c: lenient_int(c, dtype) for c in cols})


def parse_date(df: DataFrame, col: str, fmt: str | None = None) -> DataFrame:
    """Replace a text column with a date; unreadable text becomes NULL."""
    parsed = parse_ledger_date(col) if fmt is None else parse_date_with_format(col, fmt)
    return df.withColumn(col, parsed)


def coerce_numeric(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Replace text columns with the decimal numbers they hold; junk becomes
    NULL."""
    return df.withColumns({c: lenient_double(c) for c in cols})


def drop_missing(df: DataFrame, subset: Iterable[str]) -> DataFrame:
    """Drop rows where any listed column is NULL or NaN."""
    return df.na.drop(how="any", subset=list(subset))


def parse_timestamp(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """A date or ISO date text as a zoneless timestamp at midnight."""
    return df.withColumn(out or col, F.col(col).cast("date").cast("timestamp_ntz"))
