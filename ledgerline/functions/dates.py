"""Dates written as ``yyyyMMdd`` text, and calendar quarters."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def yyyymmdd_date(text: Column) -> Column:
    """Eight-digit ``yyyyMMdd`` text as a date; anything else is NULL."""
    # Year 0000 has no calendar date outside Spark's proleptic calendar.
    return F.when(text.rlike(r"^(?!0000)[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))


def filing_date(text: Column) -> Column:
    """``yyyyMMdd`` as a date, else a bare ``yyyy`` as 1 January, else NULL."""
    bare_year = F.when(text.rlike(r"^(?!0000)[0-9]{4}$"),
                       F.try_to_date(F.concat(text, F.lit("0101")), "yyyyMMdd"))
    return F.coalesce(yyyymmdd_date(text), bare_year)


def quarter_label(date: Column, separator: str = "Q") -> Column:
    """Calendar quarter of a date as text, ``2021Q4`` (or ``2021q4``)."""
    return F.concat(F.year(date).cast("string"), F.lit(separator), F.quarter(date).cast("string"))


def batch_of_date(date: Column) -> Column:
    """Delivery-quarter name of a date, ``2021q4``."""
    return quarter_label(date, "q")


def quarter_bounds(quarter: str) -> tuple[dt.date, dt.date]:
    """Half-open date range ``[start, end)`` of a quarter written ``YYYYQn``."""
    m = re.fullmatch(r"\s*(\d{4})\s*[qQ]\s*([1-4])\s*", quarter or "")
    if not m:
        raise ValueError(f"quarter must look like 2021Q4, got {quarter!r}")
    year, q = int(m.group(1)), int(m.group(2))
    start = dt.date(year, 3 * (q - 1) + 1, 1)
    end = dt.date(year + 1, 1, 1) if q == 4 else dt.date(year, 3 * q + 1, 1)
    return start, end


def in_quarter(date: Column, quarter: str) -> Column:
    """True when ``date`` falls in the calendar quarter ``YYYYQn``.

    Written as a range on the date itself so the predicate can reach a scan.
    """
    start, end = quarter_bounds(quarter)
    return (date >= F.lit(start)) & (date < F.lit(end))


def timestamp_ntz_literal(value: dt.datetime | dt.date) -> Column:
    """A wall-clock timestamp literal, independent of session and machine time zones."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def period_text_may_fall_in(text: Column, quarter: str) -> Column:
    """A cheap superset test for "this ``yyyyMMdd`` (or bare ``yyyy``) text parses to a
    date in ``quarter``", written on the raw text so Parquet can skip row groups.

    Eight-digit text sorts like the date it spells; a bare year means 1 January,
    so it can only fall in a first quarter. Callers still apply the exact date
    predicate afterwards.
    """
    start, end = quarter_bounds(quarter)
    last = end - dt.timedelta(days=1)
    cond = text.between(start.strftime("%Y%m%d"), last.strftime("%Y%m%d"))
    if start.month == 1:
        cond = cond | (text == F.lit(str(start.year)))
    return cond
