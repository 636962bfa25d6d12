"""Hashed keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands in for NULL before hashing, so NULL and '' hash differently.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*fields: Column | str, null_text: str = SURROGATE_NULL) -> Column:
    """Lower-case hex MD5 of the fields as text joined by ``-``.

    ``('a-b', 'c')`` and ``('a', 'b-c')`` give the same key; that layout is kept
    so keys match those produced elsewhere from the same fields.
    """
    parts = [F.coalesce(F.col(f).cast("string") if isinstance(f, str) else f.cast("string"),
                        F.lit(null_text)) for f in fields]
    return F.md5(F.concat_ws("-", *parts))
