"""Column expressions that turn raw ledger text into typed values.

Every function here takes and returns a ``Column`` built only from Spark's
built-in expressions, so the parsing runs inside whole-stage code generation
on the executors and costs no Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of a text before it is read:
# space, tab, line feed, carriage return, form feed and vertical tab.
WHITESPACE = " \t\n\r\f\x0b"

# A time of day from 0:00 to 23:59:59.999999999.
_TIME_TEXT = r"(?:[01]?\d|2[0-3]):[0-5]?\d(?::[0-5]?\d(?:\.\d{1,9})?)?"

# A business date: a 4-digit year alone, with a month, or with a month and a
# day, and then only an optional time of day after a space or 'T'.  Group 1 is
# the date part, which Spark's date cast completes to the first day when the
# month or day is missing and rejects when the calendar has no such day.
DATE_TEXT = (
    rf"^(?=\d{{4}}(?:-\d{{1,2}})?\z|\d{{4}}-\d{{1,2}}-\d{{1,2}}(?:[ T]{_TIME_TEXT})?\z)"
    r"(\d{4}(?:-\d{1,2}){0,2})"
)

# An integer amount: optional sign, digits, optional fraction.
INTEGER_TEXT = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)\z"

# A decimal floating-point number: optional sign, digits, optional fraction,
# optional exponent.
DECIMAL_TEXT = r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """The text without surrounding white space; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def parse_ledger_date(c: Column | str) -> Column:
    """Read a business date as year-month-day.

    Accepts ``yyyy``, ``yyyy-M`` and ``yyyy-M-d`` with one- or two-digit
    month and day, a full date optionally followed by a time of day, after
    removing surrounding white space.  Impossible dates, other layouts
    (``3/14/2022``, ``20220314``), words and NULL give NULL.
    """
    date_part = F.regexp_extract(strip_ws(c), DATE_TEXT, 1)
    return date_part.try_cast("date")


def parse_date_with_format(c: Column | str, fmt: str) -> Column:
    """Read a date in an explicit pattern such as ``M/d/yyyy``; NULL when it
    does not fit."""
    return F.try_to_date(strip_ws(c), fmt)


def lenient_int(c: Column | str, dtype: str = "bigint") -> Column:
    """Read an integer amount, cutting any fraction toward zero.

    ``'12.7'`` gives 12, ``'-12.7'`` gives -12 and ``'.5'`` gives 0.
    Thousands separators, exponents, words, empty text, NULL and numbers
    outside ``dtype`` give NULL.
    """
    t = strip_ws(c)
    # The digits before the point, with their sign; '.5' and '-.5' leave
    # no digits and read as 0.
    whole = F.substring_index(t, ".", 1)
    value = F.when(whole.isin("", "+", "-"), F.lit(0).cast(dtype)).otherwise(
        whole.try_cast(dtype)
    )
    return F.when(t.rlike(INTEGER_TEXT), value)


def lenient_double(c: Column | str) -> Column:
    """Read a decimal number, with fraction and exponent, as a double.

    Text that is not a decimal number, NULL, and values that overflow to an
    infinity give NULL.
    """
    t = strip_ws(c)
    d = F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))
    return F.when(F.abs(d) < F.lit(float("inf")), d)


def clean_label(c: Column | str) -> Column:
    """A category code: trimmed and upper-cased; NULL when nothing remains."""
    t = F.upper(strip_ws(c))
    return F.when(t != F.lit(""), t)


def present_text(c: Column | str) -> Column:
    """True when the text holds something other than white space."""
    return F.coalesce(strip_ws(c) != F.lit(""), F.lit(False))
