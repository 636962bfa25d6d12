"""Pivot, unpivot, value listings and generated series."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import timestamp_ntz_literal
from ledgerline.operators.ranking import global_row_number


def _slug_identifier(text: str) -> str:
    s = re.sub(r"[ -]+", "_", str(text).lower())
    s = re.sub(r"[^a-z0-9_]+", "", s)
    return "_" + s if re.match(r"^[0-9]", s) else s


def pivot(df: DataFrame, group_by: Sequence[str], column: str, values: Sequence, agg: str = "sum",
          cmp: str = "=", prefix: str = "", suffix: str = "", then_value=1, else_value=0,
          quote_identifiers: bool = True, distinct: bool = False) -> DataFrame:
    """One conditional aggregate per value, e.g. ``sum(case when col = v then 1 else 0)``.

    Unlike ``GroupedData.pivot`` an absent value yields ``else_value`` summed
    (0), not NULL, and the comparison operator is a parameter. Output column
    names are ``prefix + value + suffix``, slugified unless quoted.
    """
    ops = {"=": lambda a, b: a == b, "!=": lambda a, b: a != b, "<>": lambda a, b: a != b,
           "<": lambda a, b: a < b, "<=": lambda a, b: a <= b, ">": lambda a, b: a > b,
           ">=": lambda a, b: a >= b}
    if cmp not in ops:
        raise ValueError(f"unsupported comparison {cmp!r}")
    aggs = []
    for v in values:
        cond = F.when(ops[cmp](F.col(column), F.lit(v)), F.lit(then_value)).otherwise(F.lit(else_value))
        name = f"{prefix}{v}{suffix}" if quote_identifiers else _slug_identifier(f"{prefix}{v}{suffix}")
        aggs.append(_agg(agg, cond, distinct).alias(name))
    return df.groupBy(*group_by).agg(*aggs)


def _agg(name: str, col: Column, distinct: bool = False) -> Column:
    if distinct:
        fns = {"sum": F.sum_distinct, "count": F.count_distinct}
    else:
        fns = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min, "avg": F.avg}
    if name not in fns:
        raise ValueError(f"unsupported aggregate {name!r}")
    return fns[name](col)


def unpivot(df: DataFrame, exclude: Sequence[str] = (), remove: Sequence[str] = (),
            field_name: str = "field_name", value_name: str = "value", cast_to: str = "string") -> DataFrame:
    """Columns to rows: ``exclude`` columns are kept as identifiers, ``remove``
    columns are dropped, every other column becomes ``(field_name, value)``.

    Values are cast to ``cast_to``; NULL values stay as rows. One scan, one
    ``Expand``, no shuffle.
    """
    ids = list(exclude)
    gone = {c.lower() for c in [*ids, *remove]}
    turned = [c for c in df.columns if c.lower() not in gone]
    if not turned:
        raise ValueError("no columns left to unpivot")
    casted = df.select(*ids, *[F.col(c).cast(cast_to).alias(c) for c in turned])
    return casted.unpivot(ids, turned, field_name, value_name)


def column_values(df: DataFrame, column: str, max_records: int | None = None,
                  where: Column | str | None = None, order_by: Mapping[str, Column] | None = None) -> DataFrame:
    """Distinct values of ``column`` (NULL included) with their row counts.

    ``rank`` = 1 for the most frequent value; ties go to the smaller value,
    NULL last. ``order_by`` ranks by other aggregates of the rows instead, highest
    first, and returns them by name: ``{"last_batch": F.max("batch")}``. The grouping partially aggregates before the shuffle; ranks
    come from a distributed sort, so many distinct values never meet in one
    task.
    """
    if where is not None:
        df = df.filter(F.expr(where) if isinstance(where, str) else where)
    grouped = df.groupBy(F.col(column).alias("value"))
    figures = order_by or {"n": F.count(F.lit(1))}
    counts = grouped.agg(*(figure.alias(name) for name, figure in figures.items()))
    order = [*(F.col(name).desc() for name in figures), F.col("value").asc_nulls_last()]
    if max_records is not None:
        # A bounded top-k: Spark keeps at most max_records rows per task.
        top = counts.orderBy(*order).limit(max_records)
        return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return global_row_number(counts, order, "rank")


def column_values_or_default(spark: SparkSession, table: str, column: str,
                             default: Sequence | None = None, **kwargs) -> DataFrame:
    """``column_values`` over a catalog table, or the ``default`` list if it is missing."""
    if spark.catalog.tableExists(table):
        return column_values(spark.table(table), column, **kwargs)
    rows = [(v, None, i + 1) for i, v in enumerate(default or [])]
    return spark.createDataFrame(rows, "value string, n bigint, rank int")


def generate_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """``generated_number`` = 1..upper_bound; a non-positive bound is an error."""
    if upper_bound <= 0:
        raise ValueError("upper_bound must be positive")
    return spark.range(1, upper_bound + 1).select(F.col("id").alias("generated_number"))


_UNITS = {"day": "DAY", "week": "WEEK", "month": "MONTH", "quarter": "QUARTER", "year": "YEAR",
          "hour": "HOUR", "minute": "MINUTE", "second": "SECOND"}


def date_spine(spark: SparkSession, datepart: str, start_date: dt.date | dt.datetime,
               end_date: dt.date | dt.datetime) -> DataFrame:
    """``date_<datepart>`` = start + i units for each i with the result before ``end_date``.

    The count of periods is the number of calendar boundaries between both
    ends, taken on truncated values, so 31 January to 1 February is one month.
    """
    unit = _UNITS[datepart.lower()]
    start = timestamp_ntz_literal(start_date)
    end = timestamp_ntz_literal(end_date)
    n = spark.range(1).select(F.timestamp_diff(unit, F.date_trunc(unit, start), F.date_trunc(unit, end))
                              .alias("n")).first()["n"]
    if n is None or n <= 0:
        raise ValueError("end_date must be after start_date")
    spine = spark.range(0, n).select(F.timestamp_add(unit, F.col("id"), start).alias(f"date_{datepart.lower()}"))
    return spine.filter(F.col(f"date_{datepart.lower()}") < end)
