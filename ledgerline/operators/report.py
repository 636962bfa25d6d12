"""One summary table for a list of checks."""

from __future__ import annotations

import operator
import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OPS = {"!=": operator.ne, "<>": operator.ne, "=": operator.eq, "==": operator.eq, ">": operator.gt,
        ">=": operator.ge, "<": operator.lt, "<=": operator.le}


@dataclass
class CheckSpec:
    """A check's violations plus how to score them.

    ``fail_calc`` aggregates the violations (``count(*)`` when None); ``where``
    filters them first. ``warn_if`` / ``error_if`` are conditions on the
    failure count such as ``"!=0"`` or ``">10"``. With ``severity="warn"`` a
    check never reports ``fail``.
    """

    violations: DataFrame
    fail_calc: Column | None = None
    where: Column | str | None = None
    warn_if: str = "!=0"
    error_if: str = "!=0"
    severity: str = "error"


@dataclass
class RowRule:
    """A condition that is true for rows that violate a check (false or NULL: they don't), scored like a ``CheckSpec``."""

    violated: Column | str
    warn_if: str = "!=0"
    error_if: str = "!=0"
    severity: str = "error"


def _condition(failures: Column, rule: str) -> Column:
    m = re.fullmatch(r"\s*(!=|<>|==|=|>=|<=|>|<)\s*(-?\d+)\s*", rule)
    if not m:
        raise ValueError(f"condition must look like '!=0' or '>10', got {rule!r}")
    return _OPS[m.group(1)](failures, F.lit(int(m.group(2))))


def _status(spec: CheckSpec | RowRule) -> Column:
    """pass, warn or fail by the column ``failures``."""
    if spec.severity not in ("error", "warn"):
        raise ValueError("severity must be 'error' or 'warn'")
    failures = F.col("failures")
    error = _condition(failures, spec.error_if) if spec.severity == "error" else F.lit(False)
    return F.when(error, "fail").when(_condition(failures, spec.warn_if), "warn").otherwise("pass")


def check_report(checks: Mapping[str, CheckSpec | tuple[DataFrame, Column | None]]) -> DataFrame:
    """``(check, failures, status)`` for each named check; status is pass, warn or fail.

    Each entry is a ``CheckSpec`` or a ``(violations, fail_calc)`` pair. Every
    check is evaluated even when another fails; each contributes one
    aggregated row, so only counts travel, never violating rows.
    """
    parts = []
    for name, spec in checks.items():
        if not isinstance(spec, CheckSpec):
            spec = CheckSpec(*spec)
        status = _status(spec)
        rows = spec.violations
        if spec.where is not None:
            rows = rows.filter(F.expr(spec.where) if isinstance(spec.where, str) else spec.where)
        calc = spec.fail_calc if spec.fail_calc is not None else F.count(F.lit(1))
        parts.append(rows.agg(F.coalesce(calc.cast("bigint"), F.lit(0).cast("bigint")).alias("failures"))
                     .select(F.lit(name).alias("check"), "failures").withColumn("status", status))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def violating_rows(df: DataFrame, rules: Mapping[str, RowRule], into: str = "failed_checks") -> DataFrame:
    """Rows that violate a rule, whole, with the names of all the rules they violate. All rules are tested in one pass."""
    if into.lower() in (c.lower() for c in df.columns):
        raise ValueError(f"the table has a column {into!r}; pass another name")
    failed = [F.when(F.expr(rule.violated) if isinstance(rule.violated, str) else rule.violated, F.lit(name))
              for name, rule in rules.items()]
    return df.withColumn(into, F.array_compact(F.array(*failed))).filter(F.size(into) > 0)


def row_check_report(df: DataFrame, rules: Mapping[str, RowRule], folder: str, into: str = "failed_checks") -> DataFrame:
    """``(check, failures, status)`` for rules on single rows, reading the table once whatever their number.

    The violating rows are stored in ``folder`` with the names of the rules they violate, and counted there.
    """
    statuses = {name: _status(rule) for name, rule in rules.items()}
    violating_rows(df, rules, into).write.parquet(folder)
    counts = df.sparkSession.read.parquet(folder).agg(*(
        F.count_if(F.array_contains(into, name)).alias(f"rule{i}") for i, name in enumerate(rules)))
    listed = counts.select(F.explode(F.array(*(
        F.struct(F.lit(name).alias("check"), F.col(f"rule{i}").alias("failures")) for i, name in enumerate(rules)))).alias("line"))
    status = F.coalesce(*(F.when(F.col("check") == name, status) for name, status in statuses.items()))
    return listed.select("line.*").withColumn("status", status)
