import csv
import datetime as dt
import re

import pyarrow.parquet as pq
import pytest

from ledgerline.plans.landed_loads import parse_statement_exports, scan_quarter, ticker_lines
from tests.bags import assert_same_bag
from tests.conftest import data_dir
from tests.brute_force import finite, whole


def _python_csv_exports(rows):
    rows = set((r["path"], r["arrived_at"], r["line_no"], r["line"]) for r in rows)
    rows = [r for r in rows if r[0].startswith("exports/") and r[0].endswith(".csv")]
    latest = {}
    for p, a, _, _ in rows:
        latest[p] = max(latest.get(p, a), a)
    out = []
    for p, a, n, line in rows:
        if a != latest[p] or n <= 1:
            continue
        fields = next(csv.reader([line]))
        if len(fields) != 8:
            continue
        f = [x if x != "" else None for x in fields]
        date = None
        if f[2] is not None:
            if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", f[2]):
                continue
            try:
                date = dt.date.fromisoformat(f[2])
            except ValueError:
                continue
        year = whole(f[3])
        if f[3] is not None and year is None:
            continue
        value = finite(f[6])
        if f[6] is not None and value is None:
            continue
        statement = re.search(r"([^/]+)\.csv$", p).group(1)
        out.append((p, n, statement, f[0], f[1], date, year, f[4], f[5], value, f[7]))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_exports_match_python_csv(spark, scale):
    base = data_dir(scale)
    rows = pq.read_table(f"{base}/landed_files.parquet").to_pylist()
    lines = spark.read.parquet(f"{base}/landed_files.parquet")
    records, rejects = parse_statement_exports(lines)
    assert_same_bag([tuple(r) for r in records.collect()], _python_csv_exports(rows), label=scale)
    assert rejects.count() > 0


def test_exports_edge_lines(spark):
    t0, t1 = dt.datetime(2022, 1, 1), dt.datetime(2022, 2, 1)
    p = "exports/x/2021q4_00/balance_sheet.csv"
    # Made-up export lines: quoting, too few / too many fields, bad year, a
    # later delivery of the same path, and an exact repeat.
    lines = [
        (p, t0, 1, "﻿ticker,cik,filing_date,fiscal_year,fiscal_period,tag,value,unit"),
        (p, t0, 2, "old,1,2021-12-31,2021,FY,Assets,1,USD"),
        (p, t1, 1, "﻿ticker,cik,filing_date,fiscal_year,fiscal_period,tag,value,unit"),
        (p, t1, 2, 'abc,"1,2",2021-12-31,2021.0,FY,"Say ""hi""",1.5E3,USD'),
        (p, t1, 2, 'abc,"1,2",2021-12-31,2021.0,FY,"Say ""hi""",1.5E3,USD'),
        (p, t1, 3, ",7,2021-12-31,2021,FY,Assets,-4,USD"),
        (p, t1, 4, "x,7,2021-12-31,2021,FY,Assets,5"),
        (p, t1, 5, "x,7,2021-12-31,2021,FY,Assets,5,USD,extra"),
        (p, t1, 6, "x,7,2021-12-31,twenty,FY,Assets,5,USD"),
        (p, t1, 7, "x,7,2021-13-31,2021,FY,Assets,5,USD"),
        (p, t1, 8, "x,7,,,FY,Assets,NaN,USD"),
    ]
    df = spark.createDataFrame(lines, "path string, arrived_at timestamp_ntz, line_no bigint, line string")
    records, rejects = parse_statement_exports(df)
    got = sorted(tuple(r) for r in records.collect())
    assert got == [
        (p, 2, "balance_sheet", "abc", "1,2", dt.date(2021, 12, 31), 2021, "FY", 'Say "hi"', 1500.0, "USD"),
        (p, 3, "balance_sheet", None, "7", dt.date(2021, 12, 31), 2021, "FY", "Assets", -4.0, "USD"),
    ]
    assert sorted(r["line_no"] for r in rejects.collect()) == [4, 5, 6, 7, 8]


def test_ticker_lines_split_on_first_tab(spark):
    t = dt.datetime(2024, 6, 1)
    lines = [("landing/a/ticker.txt", t, 1, "abc\t 0003 "), ("landing/a/ticker.txt", t, 2, "solo"),
             ("landing/a/ticker.txt", t, 3, "x\ty\tz"), ("landing/a/ticker.txt", t, 3, "x\ty\tz"),
             ("landing/a/ticker.txt", t, 4, "\t12"), ("landing/a/sub.txt", t, 1, "a\tb")]
    df = spark.createDataFrame(lines, "path string, arrived_at timestamp_ntz, line_no bigint, line string")
    got = sorted(tuple(r) for r in ticker_lines(df).drop("arrived_at").collect())
    assert got == [("landing/a/ticker.txt", 1, "abc", " 0003 "), ("landing/a/ticker.txt", 2, "solo", None),
                   ("landing/a/ticker.txt", 3, "x", "y\tz"), ("landing/a/ticker.txt", 4, None, "12")]
    empty = ticker_lines(df.filter("path = 'none'"))
    assert empty.columns == ["path", "arrived_at", "line_no", "ticker", "cik"] and empty.count() == 0


def test_scan_of_one_quarter(spark):
    first, second = dt.datetime(2022, 1, 1), dt.datetime(2022, 2, 1)
    rows = [("a/2021q4_00_sub.txt", first, 1, "adsh\tcik"), ("a/2021q4_00_sub.txt", first, 2, "old\t1"),
            ("a/2021q4_00_sub.txt", second, 1, "\ufeffFILED\t Cik \tadsh"), ("a/2021q4_00_sub.txt", second, 2, "20220101\t 7 \tn"),
            ("a/2021q4_00_sub.txt", second, 3, ""), ("a/2021q4_00_num.txt", first, 2, "x"), ("2021q4/x_sub.txt", first, 2, "x"), ("a/2021q3_sub.txt", first, 2, "x")]
    lines = spark.createDataFrame(rows, "path string, arrived_at timestamp_ntz, line_no bigint, line string")
    got = scan_quarter(lines, 2021, 4).select("batch", "line_no", "adsh", "cik", "name", "filed").collect()
    assert sorted(map(tuple, got)) == [("2021q4", 2, "n", " 7 ", None, "20220101"), ("2021q4", 3, None, None, None, None)]
    for year, quarter in ((2020, 1), (2008, 4), (2021, 5)):
        with pytest.raises(ValueError):
            scan_quarter(lines, year, quarter)
