"""URL filters against a plain union of addresses, and the forms of canonical links."""

import random
from urllib.parse import urljoin, urlsplit

from ledgerline.llm.url_aliases import UrlRule, canonical_links, filter_urls

RULES = [UrlRule("org", "/", True), UrlRule("bad.org", "/x", False), UrlRule("com", "/a", False), UrlRule("com", "/ab", True)]


def own_rule(url):
    host, path = urlsplit(url).netloc.lower(), urlsplit(url).path
    fits = [r for r in RULES if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
    return host, path, max(fits, key=lambda r: len(str(r)), default=None)


def expected(pages, links):
    same = {}
    key = lambda url: url.split("#")[0]

    def find(x):
        while same.setdefault(x, x) != x:
            x = same[x]
        return x

    for a, b in links:
        if a and b:
            same[find(key(a))] = find(key(b))
    decisions = {}
    for node in list(same):
        if rule := own_rule(node)[2]:
            decisions.setdefault(find(node), set()).add(rule.allow)
    out = []
    for page_id, url in pages:
        host, path, rule = own_rule(url) if url else ("", "", None)
        allow = rule.allow if rule else not url or decisions.get(find(key(url))) != {False}
        out.append((page_id, host, path, str(rule) if rule else None, "allow" if allow else "block"))
    return sorted(out)


def test_blocks_reach_aliases_but_not_allowed_pages(spark):
    rng = random.Random(4)
    urls = [f"http://{h}.{d}/{p}{i}" for h in ("bad", "www.bad", "ok") for d in ("org", "com", "net") for p in ("a", "ab", "x", "q") for i in range(12)]
    pages = [(i, u + rng.choice(["", "#top", "?a=b"])) for i, u in enumerate(urls)] + [(998, urls[0]), (998, urls[0]), (999, None)]
    links = [(rng.choice(pages[:-1])[1], rng.choice(pages[:-1])[1]) for _ in range(110)]
    links += [("http://gone.com/a", urls[-1]), (None, urls[3]), (urls[4], None), links[0], (urls[5], urls[5])]
    rows = spark.createDataFrame([(*p, "extra", "extra", True) for p in pages], "page_id long, url string, host string, address string, blocked boolean")
    result = filter_urls(rows, spark.createDataFrame(links, "from_url string, to_url string"), RULES)
    assert result.columns == ["page_id", "url", "address", "blocked", "host", "path", "rule", "verdict"]
    got = sorted(map(tuple, result.select("page_id", "host", "path", "rule", "verdict").collect()))
    assert got == expected(pages, links) and {"allow", "block"} == {r[4] for r in got if r[3] is None}


def test_odd_addresses_and_no_links(spark):
    urls = [None, "", "no address", "http://ORG", "HTTP://x.Org/", "http://x.org/", "a://b://c/d?e"]
    no_links = spark.createDataFrame([], "from_url string, to_url string")
    got = filter_urls(spark.createDataFrame([(u,) for u in urls], "url string"), no_links, RULES).collect()
    assert {r["url"]: (r["host"], r["path"], r["rule"]) for r in got} == {
        None: ("", "", None), "": ("", "", None), "no address": ("", "", None), "http://ORG": ("org", "", None),
        "HTTP://x.Org/": ("x.org", "/", "org/"), "http://x.org/": ("x.org", "/", "org/"), "a://b://c/d?e": ("b:", "//c/d", None)}
    assert all(r["verdict"] == "allow" for r in got)
    assert filter_urls(spark.createDataFrame([], "url string"), no_links, RULES).collect() == []


def test_canonical_links_become_absolute(spark):
    bases = ["http://a.net", "http://a.net/b/c?d#e", "https://a.net/b/"]
    targets = ["http://z.org/1", "//z.org/2", "/3", "4", "5/6?x=1&amp;y=2"]
    html = [f'<head><link href=other rel=icon><LINK class="k" {attributes}></head><link rel=canonical href=late>' for t in targets
            for attributes in (f'rel="canonical" href="{t}"', f"href='{t}' rel=canonical")]
    rows = [(b, h) for b in bases for h in html]
    got = canonical_links(spark.createDataFrame([*rows, ("http://a.net", None), ("http://a.net", "<p>canonical")], "url string, html string"))
    assert sorted(map(tuple, got.collect())) == sorted(
        (b, urljoin(b, t.replace("&amp;", "&"))) for b in bases for t in targets for _ in range(2))
