"""Text files landed as lines: ``(path, arrived_at, line_no, line)``.

A delivery is one ``(path, arrived_at)``; lines identical in all four columns
are one line. Helpers here pick deliveries and split lines with built-in
string functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Landed lines with exact repeats removed."""
    return lines.select("path", "arrived_at", "line_no", "line").dropDuplicates()


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """Lines of the latest delivery of each path.

    The latest ``arrived_at`` per path comes from an aggregation (partial on
    the map side), and the lines are kept with a join on it, so a large file
    never forms one window partition.
    """
    latest = lines.groupBy("path").agg(F.max("arrived_at").alias("arrived_at"))
    return lines.join(latest, ["path", "arrived_at"], "left_semi")


def first_deliveries(lines: DataFrame) -> DataFrame:
    """Lines of the first delivery of each path."""
    first = lines.groupBy("path").agg(F.min("arrived_at").alias("arrived_at"))
    return lines.join(first, ["path", "arrived_at"], "left_semi")


def split_first_tab(line: Column) -> tuple[Column, Column]:
    """``(before, after)`` the first tab; ``after`` is NULL without a tab; '' is NULL."""
    pos = F.instr(line, "\t")
    before = F.when(pos > 0, F.substring(line, F.lit(1), pos - 1)).otherwise(line)
    after = F.when(pos > 0, F.substring(line, pos + 1, F.length(line)))
    return F.nullif(before, F.lit("")), F.nullif(after, F.lit(""))


def tab_fields(line: Column) -> Column:
    """Array of tab-separated fields, a trailing carriage return removed."""
    return F.split(F.regexp_replace(line, "\r$", ""), "\t", -1)


def header_positions(header_line: Column, names: list[str]) -> list[Column]:
    """1-based position of each wanted name in a header line (0 when absent).

    Names are matched after trimming blanks, removing a byte-order mark and
    lower-casing.
    """
    cleaned = F.transform(tab_fields(header_line),
                          lambda h: F.lower(F.trim(F.regexp_replace(h, "﻿", ""))))
    return [F.array_position(cleaned, n).cast("int") for n in names]


def quoted_field_count(line: Column, sep: str = ",") -> tuple[Column, Column]:
    """``(fields, well_quoted)`` of a CSV line that uses '"' quotes with '""' escapes.

    Quoted fields (a quote right after a separator or the line start, up to
    the closing quote right before a separator or the line end) are emptied
    before counting separators; any quote left over means the line is not
    well quoted. The possessive repeats match a field of any length without
    recursion.
    """
    s = sep.replace("\\", "\\\\")
    unquoted = F.regexp_replace(line, f'(^|{s})"(?:[^"]++|"")*+"(?={s}|$)', "$1")
    fields = F.size(F.split(unquoted, s, -1))
    well_quoted = F.instr(unquoted, '"') == 0
    return fields, well_quoted
