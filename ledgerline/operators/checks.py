"""Data-quality checks. Each returns the rows that violate it (empty = pass).

A predicate that evaluates to NULL is not a violation unless a check says so.
All checks are single aggregations, filters or anti joins, so they partially
aggregate before shuffling and never gather a group into one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import timestamp_ntz_literal


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values occurring in more than one row: ``unique_field, n_records``."""
    return (df.select(F.col(column).alias("unique_field"))
            .filter(F.col("unique_field").isNotNull())
            .groupBy("unique_field").agg(F.count(F.lit(1)).alias("n_records"))
            .filter(F.col("n_records") > 1))


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL, returned whole."""
    return df.filter(F.col(column).isNull())


def relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent: ``from_field`` (repeats kept)."""
    keys = parent.select(F.col(field).alias("_parent_key")).filter(F.col("_parent_key").isNotNull())
    return (child.select(F.col(column).alias("from_field"))
            .filter(F.col("from_field").isNotNull())
            .join(keys, F.col("from_field") == F.col("_parent_key"), "left_anti"))


def relationships_where(child: DataFrame, column: str, parent: DataFrame, field: str,
                        from_condition: Column | str = "1=1",
                        to_condition: Column | str = "1=1") -> DataFrame:
    """``relationships`` with a filter on each side: ``id, right_id`` (always NULL)."""
    fc = F.expr(from_condition) if isinstance(from_condition, str) else from_condition
    tc = F.expr(to_condition) if isinstance(to_condition, str) else to_condition
    orphans = relationships(child.filter(fc), column, parent.filter(tc), field)
    return orphans.select(F.col("from_field").alias("id"), F.lit(None).cast("string").alias("right_id"))


def accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Distinct non-NULL values outside ``values``: ``value_field, n_records``."""
    v = F.col(column)
    return (df.filter(v.isNotNull() & ~v.isin(list(values)))
            .groupBy(v.alias("value_field")).agg(F.count(F.lit(1)).alias("n_records")))


def not_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Distinct values found in the deny list: ``value_field``."""
    return df.select(F.col(column).alias("value_field")).filter(F.col("value_field").isin(list(values))).distinct()


def _group_counts(df: DataFrame, group_by: Sequence[str], name: str) -> DataFrame:
    if group_by:
        return df.groupBy(*group_by).agg(F.count(F.lit(1)).alias(name))
    return df.agg(F.count(F.lit(1)).alias(name)).withColumn("_one", F.lit(1))


def equal_rowcount(a: DataFrame, b: DataFrame, group_by: Sequence[str] = (),
                   strict: bool = False) -> DataFrame:
    """Per group: ``count_a, count_b, diff_count`` (NULL when a side lacks the group).

    Failures are ``sum(diff_count)``. With ``strict`` a missing side counts as 0
    and group keys are matched NULL-safely.
    """
    keys = list(group_by) or ["_one"]
    ca, cb = _group_counts(a, group_by, "count_a"), _group_counts(b, group_by, "count_b")
    if strict:
        cond = [ca[k].eqNullSafe(cb[k]) for k in keys]
        joined = ca.join(cb, cond, "full").select(
            *[F.coalesce(ca[k], cb[k]).alias(k) for k in keys],
            F.coalesce("count_a", F.lit(0)).alias("count_a"),
            F.coalesce("count_b", F.lit(0)).alias("count_b"))
    else:
        joined = ca.join(cb, keys, "full")
    out = joined.withColumn("diff_count", F.abs(F.col("count_a") - F.col("count_b")))
    return out.select(*list(group_by), "count_a", "count_b", "diff_count")


def fewer_rows_than(model: DataFrame, compare: DataFrame, group_by: Sequence[str] = (),
                    strict: bool = False) -> DataFrame:
    """Per group: the model's excess over the comparison (1 when equal, else 0).

    A group missing from either side scores 0 unless ``strict``, which counts
    a missing side as 0 rows and matches group keys NULL-safely.
    """
    keys = list(group_by) or ["_one"]
    a = _group_counts(model, group_by, "count_our_model")
    b = _group_counts(compare, group_by, "count_comparison_model")
    if strict:
        cond = [a[k].eqNullSafe(b[k]) for k in keys]
        j = a.join(b, cond, "full").select(
            *[F.coalesce(a[k], b[k]).alias(k) for k in keys],
            F.coalesce("count_our_model", F.lit(0)).alias("count_our_model"),
            F.coalesce("count_comparison_model", F.lit(0)).alias("count_comparison_model"))
    else:
        j = a.join(b, keys, "full")
    diff = F.col("count_our_model") - F.col("count_comparison_model")
    delta = (F.when(diff > 0, diff).when(diff == 0, F.lit(1)).otherwise(F.lit(0))).cast("bigint")
    return j.select(*list(group_by), "count_our_model", "count_comparison_model",
                    F.coalesce(delta, F.lit(0).cast("bigint")).alias("row_count_delta"))


def accepted_range(df: DataFrame, value: Column | str, min_value=None, max_value=None,
                   inclusive: bool = True) -> DataFrame:
    """Rows whose value lies outside the given bounds (NULL passes)."""
    v = _c(value)
    cond = F.lit(False)
    if min_value is not None:
        cond = cond | ((v < F.lit(min_value)) if inclusive else (v <= F.lit(min_value)))
    if max_value is not None:
        cond = cond | ((v > F.lit(max_value)) if inclusive else (v >= F.lit(max_value)))
    return df.filter(F.coalesce(cond, F.lit(False)))


def expression_is_true(df: DataFrame, expression: Column | str) -> DataFrame:
    """Rows where the expression is false (NULL is not a violation)."""
    e = F.expr(expression) if isinstance(expression, str) else expression
    return df.filter(~e)


def at_least_one(df: DataFrame, column: str, group_by: Sequence[str] = ()) -> DataFrame:
    """Groups with no non-NULL value; ungrouped, an empty table fails with one row."""
    if group_by:
        return (df.groupBy(*group_by).agg(F.count(column).alias("_n"))
                .filter(F.col("_n") == 0).select(*group_by))
    return df.agg(F.count(column).alias(f"{column}_count")).filter(F.col(f"{column}_count") == 0)


def not_constant(df: DataFrame, column: str, group_by: Sequence[str] = ()) -> DataFrame:
    """Groups whose non-NULL values have exactly one distinct value."""
    grouped = df.groupBy(*group_by) if group_by else df.groupBy()
    return (grouped.agg(F.count_distinct(F.col(column)).alias("_distinct"))
            .filter(F.col("_distinct") == 1).drop("_distinct"))


def not_empty_string(df: DataFrame, column: str, trim_whitespace: bool = True) -> DataFrame:
    """Rows whose value (trimmed unless disabled) equals ''."""
    v = F.trim(F.col(column)) if trim_whitespace else F.col(column)
    return df.filter(v == F.lit(""))


def recency(df: DataFrame, field: str, datepart: str, interval: int, as_of: dt.datetime,
            group_by: Sequence[str] = (), ignore_time_component: bool = False) -> DataFrame:
    """Groups whose latest ``field`` is before ``as_of`` minus the interval.

    ``as_of`` is a parameter rather than the clock so a rerun gives the same
    answer. Empty and all-NULL groups pass.
    """
    threshold = F.timestamp_add(datepart.upper(), F.lit(-interval), timestamp_ntz_literal(as_of))
    most_recent = F.max(F.col(field))
    if ignore_time_component:
        threshold = F.to_date(threshold)
        most_recent = F.to_date(most_recent)
    grouped = df.groupBy(*group_by) if group_by else df.groupBy()
    return (grouped.agg(most_recent.alias("most_recent"))
            .withColumn("threshold", threshold)
            .filter(F.col("most_recent") < F.col("threshold")))


def not_null_proportion(df: DataFrame, column: str, at_least: float, at_most: float = 1.0,
                        group_by: Sequence[str] = ()) -> DataFrame:
    """Groups whose share of non-NULL values lies outside ``[at_least, at_most]``."""
    grouped = df.groupBy(*group_by) if group_by else df.groupBy()
    share = F.try_divide(F.count(column).cast("double"), F.count(F.lit(1)).cast("double"))
    return (grouped.agg(share.alias("not_null_proportion"))
            .filter((F.col("not_null_proportion") < at_least) | (F.col("not_null_proportion") > at_most)))


def unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Key tuples that occur in more than one row; NULLs group together."""
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_n") > 1).select(*columns))


def assert_equal(df: DataFrame, actual: Column | str, expected: Column | str) -> DataFrame:
    """Rows where both sides are non-NULL and differ."""
    return df.filter(_c(actual) != _c(expected))


def mutually_exclusive_ranges(df: DataFrame, lower_bound: Column | str, upper_bound: Column | str,
                              partition_by: Sequence[str] = (), gaps: str = "allowed",
                              zero_length_range_allowed: bool = False) -> DataFrame:
    """Rows whose ``[lower, upper)`` range is invalid or overlaps the next one.

    Rows are ordered by ``(lower, upper)`` with NULLs last. A row violates when a
    bound is NULL, when ``lower >= upper`` (``>`` if zero length is allowed), or
    when, unless it is the partition's last row, its upper bound is ``>``
    (``allowed``), ``!=`` (``not_allowed``) or ``>=`` (``required``) the next
    row's lower bound.

    Instead of one window per partition, which would put a hot company in one
    task, the successor is derived from aggregates: inside a group of equal
    lower bounds the successor has the same lower bound, and only the group's
    last row looks at the next distinct lower bound. Distinct lower bounds per
    partition are few (dates), so only that small table is windowed.
    """
    keys = list(partition_by)
    rows = df.select(*[F.col(k) for k in keys], _c(lower_bound).alias("lower_bound"),
                     _c(upper_bound).alias("upper_bound"))

    def bad_gap(upper: Column, next_lower: Column) -> Column:
        if gaps == "allowed":
            return upper > next_lower
        if gaps == "not_allowed":
            return upper != next_lower
        if gaps == "required":
            return upper >= next_lower
        raise ValueError("gaps must be 'allowed', 'not_allowed' or 'required'")

    def invalid(lower: Column, upper: Column) -> Column:
        bad = lower > upper if zero_length_range_allowed else lower >= upper
        return lower.isNull() | upper.isNull() | bad

    def violates(lower: Column, upper: Column, next_lower: Column) -> Column:
        return invalid(lower, upper) | F.coalesce(bad_gap(upper, next_lower), F.lit(False))

    # Status of every row as if its successor shared its lower bound.
    as_inner = rows.filter(violates(F.col("lower_bound"), F.col("upper_bound"), F.col("lower_bound")))

    groups = (rows.filter(F.col("lower_bound").isNotNull())
              .groupBy(*keys, "lower_bound")
              .agg(F.max("upper_bound").alias("upper_bound"),
                   (F.count(F.lit(1)) - F.count("upper_bound")).alias("_null_uppers")))
    w = Window.partitionBy(*keys).orderBy("lower_bound")
    # The group's last row is one copy of its largest upper bound (a NULL upper
    # bound sorts last, but such a row violates in any position).
    last = (groups.withColumn("_next_lower", F.lead("lower_bound").over(w))
            .filter((F.col("_null_uppers") == 0) & F.col("upper_bound").isNotNull()))
    lower, upper = F.col("lower_bound"), F.col("upper_bound")
    as_last = violates(lower, upper, F.col("_next_lower"))
    as_inner_flag = violates(lower, upper, lower)
    cols = [*keys, "lower_bound", "upper_bound"]
    remove = last.filter(as_inner_flag & ~as_last).select(*cols)
    add = last.filter(~as_inner_flag & as_last).select(*cols)
    return as_inner.exceptAll(remove).unionAll(add)


def sequential_values(df: DataFrame, column: str, interval: int = 1, group_by: Sequence[str] = (),
                      bucket_size: int = 1 << 16, unit: str | None = None) -> DataFrame:
    """Rows whose value differs from the previous row's value plus ``interval``.

    For dates and timestamps, ``unit`` (such as ``HOUR``, ``DAY`` or ``MONTH``) is what the
    interval counts, by the calendar.

    Rows are ordered by the value inside each group; first rows pass, and a
    repeated value fails because its predecessor is its twin. Output: the group
    columns, the value and ``previous_<column>``.

    A single file can hold a large share of all lines, so the predecessor is
    found per value bucket (bounded windows) and, for a bucket's first row,
    from the previous non-empty bucket's maximum (a small table).
    """
    keys = list(group_by)
    v = F.col(column)
    prev_name = f"previous_{column}"
    bucket = F.year(v) * 12 + F.month(v) if unit else F.floor(v / F.lit(bucket_size))
    b = df.select(*keys, v).withColumn("_bucket", bucket)
    inside = Window.partitionBy(*keys, "_bucket").orderBy(column)
    b = b.withColumn("_prev_in_bucket", F.lag(v).over(inside))
    tops = b.groupBy(*keys, "_bucket").agg(F.max(v).alias("_bucket_max"))
    across = Window.partitionBy(*keys).orderBy("_bucket")
    tops = tops.withColumn("_prev_bucket_max", F.lag("_bucket_max").over(across)).drop("_bucket_max")
    joined = b.join(tops, [*keys, "_bucket"], "left")
    previous = F.when(v.isNull(), F.lit(None)).otherwise(
        F.coalesce(F.col("_prev_in_bucket"), F.col("_prev_bucket_max")))
    out = joined.withColumn(prev_name, previous)
    following = F.timestamp_add(unit, F.lit(interval), F.col(prev_name)) if unit else F.col(prev_name) + F.lit(interval)
    return (out.filter(F.col(prev_name).isNotNull() & (v != following))
            .select(*keys, column, prev_name))


def equality(a: DataFrame, b: DataFrame, compare_columns: Sequence[str] | None = None,
             exclude_columns: Sequence[str] | None = None, precision: int | None = None) -> DataFrame:
    """Two-way set difference tagged ``which_diff`` (``a_minus_b``, ``b_minus_a``).

    NULL equals NULL. Checksums of row groups are compared first, and only rows of groups that differ are shuffled and compared
    themselves, so equal relations cost two scans. Failures are the rows returned plus ``|count(a) - count(b)|``
    (see :func:`equality_failures`).
    """
    if compare_columns and exclude_columns:
        raise ValueError("pass compare_columns or exclude_columns, not both")
    if compare_columns:
        cols = list(compare_columns)
    else:
        if [c.lower() for c in a.columns] != [c.lower() for c in b.columns] and not exclude_columns:
            if sorted(c.lower() for c in a.columns) != sorted(c.lower() for c in b.columns):
                raise ValueError("relations have different columns; pass compare_columns")
        excl = {c.lower() for c in (exclude_columns or [])}
        cols = [c for c in a.columns if c.lower() not in excl]

    def prep(df: DataFrame) -> DataFrame:
        out = []
        for c in cols:
            col = F.col(c)
            if precision is not None and dict(df.dtypes)[c] in ("double", "float") or (
                    precision is not None and dict(df.dtypes)[c].startswith("decimal")):
                col = F.round(col, precision)
            out.append(col.alias(c))
        return df.select(*out)

    a, b = prep(a), prep(b)
    differing = _differing_groups(a, b)
    keep = lambda df: df.withColumn("_group", _row_group(cols)).join(F.broadcast(differing), "_group", "left_semi").drop("_group")
    return _two_way_difference(keep(a), keep(b), cols)


#: Row groups whose checksums are compared; also the most rows of the broadcast list of those that differ.
ROW_GROUPS = 1 << 16


def _row_hash(cols: Sequence[str], seed: int) -> Column:
    # A hash skips NULLs, so their places are hashed too.
    return F.xxhash64(F.lit(seed), *cols, F.array(*(F.col(c).isNull() for c in cols)))


def _row_group(cols: Sequence[str]) -> Column:
    return F.pmod(_row_hash(cols, 1), F.lit(ROW_GROUPS)).cast("int")


def _differing_groups(a: DataFrame, b: DataFrame) -> DataFrame:
    """Groups that do not hold the same rows equally often. Sums over both halves of a 64-bit hash cancel out for equal groups."""
    signed = lambda df, sign: df.select(_row_group(df.columns).alias("_group"), _row_hash(df.columns, 2).alias("hash"), F.lit(sign).alias("sign"))
    halves = [F.col("hash").bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned("hash", 32)]
    sums = signed(a, 1).unionAll(signed(b, -1)).groupBy("_group").agg(
        F.sum("sign").alias("rows"), *(F.sum(F.col("sign") * half).alias(f"half{i}") for i, half in enumerate(halves)))
    return sums.filter("rows != 0 or half0 != 0 or half1 != 0").select("_group")


def _two_way_difference(a: DataFrame, b: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct rows present on one side only, tagged ``a_minus_b`` / ``b_minus_a``.

    One shuffle: both sides are tagged, unioned and grouped by every column
    (NULLs group together, as in a set difference); partial aggregation folds
    repeated rows before the exchange.
    """
    tagged = (a.select(*cols, F.lit(1).alias("_in_a"), F.lit(0).alias("_in_b"))
              .unionByName(b.select(*cols, F.lit(0).alias("_in_a"), F.lit(1).alias("_in_b"))))
    seen = tagged.groupBy(*cols).agg(F.max("_in_a").alias("_in_a"), F.max("_in_b").alias("_in_b"))
    one_side = seen.filter(F.col("_in_a") != F.col("_in_b"))
    which = F.when(F.col("_in_a") == 1, F.lit("a_minus_b")).otherwise(F.lit("b_minus_a"))
    return one_side.select(which.alias("which_diff"), *cols)


def cardinality_equality(a: DataFrame, column: str, b: DataFrame, field: str) -> DataFrame:
    """``(value, num_rows)`` pairs present in one histogram but not the other."""
    ha = a.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("num_rows"))
    hb = b.groupBy(F.col(field).alias("value")).agg(F.count(F.lit(1)).alias("num_rows"))
    return _two_way_difference(ha, hb, ["value", "num_rows"]).drop("which_diff")
