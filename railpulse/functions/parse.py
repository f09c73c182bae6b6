"""Text parsing of raw values into typed columns; bad text yields null, never an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\r\f\v"
_NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_MONTH_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])$"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c) -> Column:
    """Text with surrounding white space removed."""
    return F.btrim(col_of(c), F.lit(WHITE_SPACE))


def blank_to_null(c) -> Column:
    """Trimmed text, or null when nothing is left."""
    t = trimmed(c)
    return F.when(t != "", t)


def finite_or_null(c) -> Column:
    """A double, with NaN and infinities turned into null."""
    x = col_of(c)
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def to_number(c) -> Column:
    """Text to a finite double; anything else (ND, empty, NaN, words, ``5d``) gives null."""
    text = trimmed(c)
    return finite_or_null(F.when(text.rlike(_NUMBER_PATTERN), text).try_cast("double"))


def parse_decimal_comma(c) -> Column:
    """Text such as ``92,5`` or ``92.5`` to 92.5; unreadable text gives null."""
    return to_number(F.translate(trimmed(c), ",", "."))


def parse_month(c) -> Column:
    """``yyyy-MM`` text (month 01-12) to the first day of that month, else null."""
    t = trimmed(c)
    return F.when(t.rlike(_MONTH_PATTERN), F.try_to_date(F.concat(t, F.lit("-01")), "yyyy-MM-dd"))


def upper_trimmed(c) -> Column:
    return F.upper(trimmed(c))
