"""Small pure-Python versions of the statement rules, used as brute-force expectations."""

from __future__ import annotations

import datetime as dt
import io
import math
import re
import zipfile

FINITE = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
WHOLE = re.compile(r"[+-]?[0-9]+(\.0*)?")


def finite(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not FINITE.fullmatch(t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def whole(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not WHOLE.fullmatch(t):
        return None
    return int(re.match(r"[+-]?[0-9]+", t).group(0))


def ymd(text):
    if text is None or not re.fullmatch(r"[0-9]{8}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y%m%d").date()
    except ValueError:
        return None


def filing_date(text):
    d = ymd(text)
    if d is None and text is not None and re.fullmatch(r"[0-9]{4}", text):
        try:
            d = dt.date(int(text), 1, 1)
        except ValueError:
            d = None
    return d


def norm_cik(text):
    if text is None:
        return None
    return re.sub(r"^0+(.)", r"\1", re.sub(r"\s", "", text))


def parse_member(data: bytes) -> list[dict]:
    lines = data.decode("utf-8").splitlines()
    header = [h.replace("﻿", "").strip().lower() for h in lines[0].split("\t")]
    rows = []
    for line in lines[1:]:
        if line == "":
            continue
        fields = line.split("\t")
        if len(fields) != len(header):
            continue
        rows.append({h: (f if f != "" else None) for h, f in zip(header, fields)})
    return rows


def archive_facts(archives: list[tuple[str, bytes]], tickers: list[tuple[str, str]]) -> list[tuple]:
    out = []
    for path, content in archives:
        try:
            zf = zipfile.ZipFile(io.BytesIO(content))
            members = {m: parse_member(zf.read(m)) for m in ("sub.txt", "num.txt", "pre.txt")}
        except Exception:
            continue
        m = re.search(r"(\d{4})[qQ](\d)", path.rsplit("/", 1)[-1])
        batch = f"{m.group(1)}q{m.group(2)}" if m and 2009 <= int(m.group(1)) <= 2024 and 1 <= int(m.group(2)) <= 4 else None
        out.extend(statement_facts(members["sub.txt"], members["num.txt"], members["pre.txt"], tickers, batch))
    return out


def statement_facts(sub, num, pre, tickers, batch=None) -> list[tuple]:
    lines = {}
    for p in pre:
        stmt = p.get("stmt").upper() if p.get("stmt") is not None else None
        if stmt in ("BS", "IS", "CF") and p.get("adsh") is not None and p.get("tag") is not None:
            lines.setdefault((p["adsh"], p["tag"]), []).append(stmt)
    subs = {}
    for s in sub:
        if s.get("adsh") is not None:
            subs.setdefault(s["adsh"], []).append(s)
    by_cik = {}
    for t, c in tickers:
        k = norm_cik(c)
        if k is not None:
            by_cik.setdefault(k, []).append(t)
    out = []
    for n in num:
        v = finite(n.get("value"))
        if v is None:
            continue
        for stmt in lines.get((n.get("adsh"), n.get("tag")), []):
            for s in subs.get(n["adsh"], [None]):
                cik = norm_cik(s.get("cik")) if s else None
                for t in by_cik.get(cik, [None]) if cik is not None else [None]:
                    out.append((stmt, t, cik, s.get("name") if s else None,
                                filing_date(s.get("period")) if s else None,
                                whole(s.get("fy")) if s else None, s.get("fp") if s else None,
                                n["tag"], v, n.get("uom"), batch if batch is not None else n.get("batch")))
    return out
