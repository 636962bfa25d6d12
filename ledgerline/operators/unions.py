"""Unions of tables with differing columns."""

from __future__ import annotations

import fnmatch
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def union_all(*relations: DataFrame) -> DataFrame:
    """Positional bag union (``UNION ALL``): columns match by position, repeats kept."""
    out = relations[0]
    for r in relations[1:]:
        out = out.union(r)
    return out


def union_relations(relations: Mapping[str, DataFrame] | Sequence[tuple[str, DataFrame]],
                    column_override: Mapping[str, str | DataType] | None = None,
                    include: Sequence[str] = (), exclude: Sequence[str] = (),
                    source_column_name: str | None = "_dbt_source_relation",
                    where: Column | str | None = None) -> DataFrame:
    """Bag union by column name over all columns in first-seen order.

    A column missing from a relation is NULL there; the first relation that
    has a column fixes its type unless ``column_override`` names another. The
    leading ``source_column_name`` column holds each row's relation name.
    ``where`` filters every input before the union.
    """
    if include and exclude:
        raise ValueError("pass include or exclude, not both")
    items = list(relations.items()) if isinstance(relations, Mapping) else list(relations)
    if not items:
        raise ValueError("no relations to union")
    inc = {c.lower() for c in include}
    exc = {c.lower() for c in exclude}
    override = {k.lower(): v for k, v in (column_override or {}).items()}
    order: list[str] = []
    types: dict[str, DataType | str] = {}
    for _, df in items:
        for f in df.schema.fields:
            key = f.name.lower()
            if (inc and key not in inc) or key in exc or key in types:
                continue
            order.append(f.name)
            types[key] = override.get(key, f.dataType)
    parts = []
    for name, df in items:
        if where is not None:
            df = df.filter(F.expr(where) if isinstance(where, str) else where)
        present = {c.lower(): c for c in df.columns}
        cols = [] if source_column_name is None else [F.lit(name).alias(source_column_name)]
        for c in order:
            src = present.get(c.lower())
            value = F.col(f"`{src}`") if src is not None else F.lit(None)
            cols.append(value.cast(types[c.lower()]).alias(c))
        parts.append(df.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def relations_by_pattern(spark: SparkSession, table_pattern: str, exclude: str = "",
                         database: str | None = None) -> list[str]:
    """Catalog tables whose name matches a SQL ``LIKE`` pattern (case-insensitive), sorted."""
    def like(name: str, pattern: str) -> bool:
        glob = pattern.replace("*", "[*]").replace("?", "[?]").replace("%", "*").replace("_", "?")
        return fnmatch.fnmatchcase(name.lower(), glob.lower())

    names = [t.name for t in spark.catalog.listTables(database) if like(t.name, table_pattern)]
    if exclude:
        names = [n for n in names if not like(n, exclude)]
    return sorted(names)


def union_by_pattern(spark: SparkSession, table_pattern: str, exclude: str = "",
                     database: str | None = None, **kwargs) -> DataFrame:
    """Scan every catalog table matching the pattern as one ``union_relations``."""
    names = relations_by_pattern(spark, table_pattern, exclude, database)
    if not names:
        raise ValueError(f"no table matches {table_pattern!r}")
    prefix = f"{database}." if database else ""
    return union_relations([(n, spark.table(prefix + n)) for n in names], **kwargs)


def union_by_prefix(spark: SparkSession, prefix: str, exclude: str = "",
                    database: str | None = None, **kwargs) -> DataFrame:
    """Tables whose name starts with ``prefix`` (``prefix%``), unioned."""
    return union_by_pattern(spark, f"{prefix}%", exclude, database, **kwargs)
