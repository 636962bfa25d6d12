"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def slugify(text: Column) -> Column:
    """Lower-case identifier-safe slug; NULL gives ''.

    Runs of spaces and '-' become '_', every other character outside
    ``a-z0-9_`` is dropped, and a leading digit gets a '_' prefix.
    """
    s = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[ -]+", "_")
    s = F.regexp_replace(s, r"[^a-z0-9_]+", "")
    return F.when(s.rlike(r"^[0-9]"), F.concat(F.lit("_"), s)).otherwise(s)


def name_matches(name: Column, search: str | None) -> Column:
    """Case-insensitive substring match with ``%`` and ``_`` as wildcards.

    An empty search matches every row, NULL names included. The search text is
    passed as a value, never spliced into SQL.
    """
    if not search:
        return F.lit(True)
    # A backslash is ILIKE's escape character; double it so it matches itself.
    return name.ilike("%" + search.replace("\\", "\\\\") + "%")
