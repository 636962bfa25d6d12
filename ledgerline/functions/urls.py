"""Splitting web addresses as text (no decoding, fragments kept)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _strip(url: Column, prefixes: tuple[str, ...]) -> Column:
    for p in prefixes:
        url = F.replace(url, F.lit(p), F.lit(""))
    return url


def url_host(url: Column) -> Column:
    """Host with any port: scheme prefixes removed, cut at '/', then at '?'."""
    s = _strip(url, ("android-app://", "http://", "https://"))
    return F.split_part(F.split_part(s, F.lit("/"), F.lit(1)), F.lit("?"), F.lit(1))


def url_path(url: Column) -> Column:
    """Path without its leading slash, cut before the query string."""
    s = _strip(url, ("http://", "https://"))
    slash = F.instr(s, "/")
    after_slash = F.split_part(F.substring(s, slash + 1, F.length(s)), F.lit("?"), F.lit(1))
    return (F.when(slash > 0, after_slash)
            .when(F.instr(s, "?") > 0, F.lit(""))
            .otherwise(s))


def url_parameter(url: Column, name: str) -> Column:
    """Value of query parameter ``name`` (text after ``name=`` up to '&'); '' is NULL."""
    t = F.split_part(url, F.lit(f"{name}="), F.lit(2))
    return F.nullif(F.split_part(t, F.lit("&"), F.lit(1)), F.lit(""))
