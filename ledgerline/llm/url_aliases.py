"""URL filters that reach every address of a page: decisions follow redirects and canonical links.

Allow and block rules name a host and the beginning of a path. An address that no rule fits takes the decision of
its aliases, the addresses that redirects and canonical links join to it. These are the connected components of a
graph with one edge for each redirect or link.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import stored
from ledgerline.llm.connected_components import connected_components

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_CANONICAL_LINK = r"(?i)<link\s[^<>]*\brel\s*=\s*[\"']?canonical\b[^<>]*>"


@dataclass(frozen=True)
class UrlRule:
    """Fits ``host`` and all its subdomains where the path begins with ``path``. Both are lower-case text as written
    in an address, such as ``org`` and ``/news/``."""

    host: str
    path: str
    allow: bool

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, from the first ``://`` to the next slash, question mark or hash, with A-Z lower-cased; and the path after
    it, to the query or fragment. Both are empty for a NULL url and one without ``://``."""
    part = lambda group: F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", group)
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def matching_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The longest rule that fits, as a struct of its text ``rule`` and of ``allow``; NULL where none fits. The rules
    become one expression, so there should be hundreds of them rather than millions."""
    found = F.when(F.lit(False), F.struct(F.lit("").alias("rule"), F.lit(True).alias("allow")))
    for rule in sorted(rules, key=lambda r: (-len(str(r)), str(r))):
        found = found.when(rule.fits(host, path), F.struct(F.lit(str(rule)).alias("rule"), F.lit(rule.allow).alias("allow")))
    return found


def address(url: Column) -> Column:
    """The form under which addresses are compared: scheme and host in lower case, a slash after them, no fragment.
    NULL for text without ``://``."""
    site = F.nullif(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*", 0), F.lit(""))
    return F.concat(F.translate(site, _UPPER, _LOWER), F.lit("/"), F.regexp_extract(url, r"(?s)^.*?://[^/?#]*/?([^#]*)", 1))


def canonical_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Where pages say that they belong: ``from_url`` and ``to_url``, the target of the first canonical link made absolute.
    Pages without such a link give no row."""
    tag = F.regexp_extract(F.col(html_col).cast("string"), _CANONICAL_LINK, 0)
    # Stored, so that each page is searched once and only short texts go on.
    links = stored(pages.select(F.col(url_col).cast("string").alias("from_url"), F.replace(
        F.regexp_extract(tag, r"(?i)\shref\s*=\s*[\"']?\s*([^\s\"'>]+)", 1), F.lit("&amp;"), F.lit("&")).alias("href")),
        "url-canonical-links").filter("href != ''")
    before = (F.when(F.col("href").rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), "")
              .when(F.col("href").startswith("//"), F.substring_index("from_url", "//", 1))
              .when(F.col("href").startswith("/"), F.regexp_extract("from_url", "^[^/?#]*://[^/?#]*", 0))
              .otherwise(F.regexp_extract(F.concat(F.regexp_extract("from_url", "^[^?#]*", 0), F.lit("/")), "^[^/]*//[^/]*/(?:.*/(?=.))?", 0)))
    return links.select("from_url", F.concat(before, "href").alias("to_url"))


def blocked_aliases(links: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Addresses that ``links`` (``from_url``, ``to_url``) join to a blocked one and to none that a rule allows, as
    column ``address``. The rules judge every linked address, also those that no page was stored for."""
    members = stored(connected_components(links.select(address(F.col("from_url")).alias("a"), address(F.col("to_url")).alias("b"))),
                     "url-aliases")
    parts = members.select("component", *(part.alias(name) for part, name in zip(host_and_path(F.col("node")), ("host", "path"))))
    blocked = (parts.select("component", matching_rule(F.col("host"), F.col("path"), rules)["allow"].alias("allow"))
               .groupBy("component").agg(F.bool_or("allow").alias("allow")).filter("not allow"))
    return members.join(blocked, "component", "left_semi").select(F.col("node").alias("address"))


def filter_urls(pages: DataFrame, links: DataFrame, rules: Sequence[UrlRule], url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) to every row; columns of these names are
    replaced and the others stay.

    The longest rule that fits a page's own address decides. Otherwise the page is blocked if one of its aliases is
    blocked and none is allowed by a rule. ``links`` holds redirects and canonical links as ``from_url`` and ``to_url``; those
    with a NULL on either side join nothing, and repeated ones change nothing. A page without an address has an empty
    host and path, and is allowed.
    """
    blocked = stored(blocked_aliases(links, rules), "url-blocked-aliases").withColumn("blocked", F.lit(True))
    url = F.col(url_col).cast("string")
    # The caller's columns travel in a struct, where no helper column can meet them.
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    judged = pages.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("page"), address(url).alias("address"),
                          *(part.alias(name) for part, name in zip(host_and_path(url), ("host", "path"))))
    # Pages without an address would all meet in one task; their row number spreads them.
    judged = judged.select("page", "host", "path", matching_rule(F.col("host"), F.col("path"), rules).alias("own"),
                           F.coalesce("address", F.monotonically_increasing_id().cast("string")).alias("address"))
    allowed = F.coalesce("own.allow", ~F.coalesce("blocked", F.lit(False)))
    return judged.join(blocked, "address", "left").select(
        *(F.col("page").getField(c).alias(c) for c in kept), "host", "path", "own.rule",
        F.when(allowed, "allow").otherwise("block").alias("verdict"))
