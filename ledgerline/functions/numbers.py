"""Parsing of numbers that arrive as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with an optional exponent: '-3.5', '1000.0', '.5', '1.5E7'.
# Spark's own string-to-double cast is looser (it accepts 'NaN', 'Infinity',
# '1d'), so the text is checked first.
FINITE_NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A whole number, optionally written with a zero fraction: '2021', '2021.0'.
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.0*)?$"


def finite_number(text: Column) -> Column:
    """Text (blanks trimmed) as a finite double, else NULL."""
    t = F.trim(text)
    value = F.when(t.rlike(FINITE_NUMBER_PATTERN), t.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def non_negative_number(text: Column) -> Column:
    """``finite_number`` restricted to values >= 0."""
    value = finite_number(text)
    return F.when(value >= 0, value)


def whole_number(text: Column) -> Column:
    """Text such as '2021' or '2021.0' as an int, else NULL."""
    t = F.trim(text)
    digits = F.regexp_extract(t, r"^([+-]?[0-9]+)", 1)
    return F.when(t.rlike(WHOLE_NUMBER_PATTERN), digits.try_cast("int"))


def normalize_cik(text: Column) -> Column:
    """Company number with blanks removed and leading zeros dropped."""
    no_blanks = F.regexp_replace(text, r"\s", "")
    return F.regexp_replace(no_blanks, r"^0+(.)", "$1")
