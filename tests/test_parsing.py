"""Reading raw ledger text: integers, decimals, dates and labels."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions import parsing as P


def _one(spark, expr, texts):
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


@pytest.mark.parametrize(
    "text, expected",
    [
        (" 12 ", 12), ("12.7", 12), ("-12.7", -12), (".5", 0), ("-.5", 0), ("12.", 12),
        ("+7", 7), ("1e3", None), ("3000000000", 3000000000), ("Infinity", None),
        ("12d", None), ("1,000", None), ("abc", None), ("NaN", None), ("", None),
        (None, None), ("-", None), (".", None), ("9223372036854775807", 9223372036854775807),
        ("9223372036854775808", None), ("2442415000000000000000", None), ("#VALUE!", None),
        ("612.0", 612), ("\t42\n", 42),
    ],
)
def test_lenient_int(spark, text, expected):
    assert _one(spark, P.lenient_int, [text]) == [expected]


def test_line_separators_are_no_part_of_a_number(spark):
    assert _one(spark, P.lenient_int, ["12\u2028", "12.5\u2028", "12.5\x85"]) == [None] * 3
    assert _one(spark, P.lenient_double, ["12.5\u2028"]) == [None]


def test_time_of_day_follows_a_full_date_only(spark):
    texts = ["2022-01-02 25:99", "2022-03 10:00", "2022 10:00", "2022-01-02\u2028", "2022-01-02T24:00"]
    assert _one(spark, P.parse_ledger_date, texts) == [None] * 5
    texts = ["2022-1-2 9:05", "2022-01-02T23:59:59.5", "2022-03", "2022"]
    assert _one(spark, P.parse_ledger_date, texts) == [
        dt.date(2022, 1, 2), dt.date(2022, 1, 2), dt.date(2022, 3, 1), dt.date(2022, 1, 1)
    ]


def test_lenient_int_32_bit(spark):
    assert _one(spark, lambda c: P.lenient_int(c, "int"), ["3000000000", "12.9"]) == [None, 12]


@pytest.mark.parametrize(
    "text, expected",
    [
        (" 12 ", 12.0), ("12.7", 12.7), ("-12.7", -12.7), (".5", 0.5), ("1e3", 1000.0),
        ("1.2345e+05", 123450.0), ("Infinity", None), ("1e999", None), ("12d", None),
        ("1,000", None), ("abc", None), ("NaN", None), ("", None), (None, None),
    ],
)
def test_lenient_double(spark, text, expected):
    assert _one(spark, P.lenient_double, [text]) == [expected]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2022-1-2", dt.date(2022, 1, 2)),
        ("2022-01-02 10:11:12", dt.date(2022, 1, 2)),
        ("2022-01-02T10:11:12", dt.date(2022, 1, 2)),
        ("  2021-04-19 ", dt.date(2021, 4, 19)),
        ("2022-03", dt.date(2022, 3, 1)),
        ("2022", dt.date(2022, 1, 1)),
        ("1/2/2022", None), ("20220314", None), ("2022-02-30", None), ("2022-13-01", None),
        ("2022-01-02 junk", None), ("unknown", None), ("N/A", None), ("#REF!", None),
        ("00/00/0000", None), (None, None),
    ],
)
def test_parse_ledger_date(spark, text, expected):
    assert _one(spark, P.parse_ledger_date, [text]) == [expected]


def test_parse_date_with_format(spark):
    got = _one(spark, lambda c: P.parse_date_with_format(c, "M/d/yyyy"), ["1/2/2022", "2022-01-02"])
    assert got == [dt.date(2022, 1, 2), None]


def test_clean_label(spark):
    got = _one(spark, P.clean_label, [" grocery ", "Fuel", "", "   ", None, "MISC"])
    assert got == ["GROCERY", "FUEL", None, None, None, "MISC"]
