"""Lines and values of a raw load, counted by hand. All archives are made up."""

import datetime as dt

from ledgerline.plans.archive_loads import extract_archives, load_raw_tables, raw_table_unparseable, raw_tables
from ledgerline.session import new_run_dir
from tests.test_archives import _zip

HEADER = "adsh\ttag\tddate\tvalue"
NUM = "\n".join([HEADER, "a\tT\t20211231\t1", "a\tT\t20211231\t1", "", " \t ", "\t\t\t", HEADER, "a\tT\t2021\t1,234", "a\tT\t 20211231 \t 5 ", "a\tT\t20210230\tNaN",
                 "a\tT\t \t", "short", "a\tT\t20211231\t7\textra", ""])
SUB = "﻿CIK \tAdsh\tfiled\tperiod\r\n 007 \ta\t20220101\t2021\r\n\r\n-7\tb\t\tx\r\n   \r\n"
TAG = "tag\nonly\n"


def archives(spark):
    whole = _zip({"num.txt": NUM.encode(), "sub.txt": SUB.encode(), "tag.txt": TAG.encode(), "pre.txt": b"adsh\ttag\n1\t2\n"})
    rows = [("x/2021q4.zip", whole), ("y/2021q4.zip", whole), ("y/2021q3.zip", whole[:50]), ("y/2030q1.zip", whole)]
    return spark.createDataFrame([(p, dt.datetime(2022, 1, 1), len(c), c) for p, c in rows],
                                 "path string, modification_time timestamp_ntz, length long, content binary")


def test_every_line_with_a_character_is_loaded(spark):
    run = new_run_dir(spark, "test_raw_lines")
    archives(spark).write.parquet(f"{run}/archives.parquet")
    report = {(r["path"], r["member"]): (r["batch"], r["success"], r["rows"]) for r in raw_tables(spark, run).collect()}
    for path in ("x/2021q4.zip", "y/2021q4.zip"):
        assert report[path, "num.txt"] == ("2021q4", True, 11) and report[path, "sub.txt"] == ("2021q4", True, 3)
        assert report[path, "tag.txt"] == ("2021q4", True, 1) and report[path, "pre.txt"] == ("2021q4", False, 0)
    assert report["y/2021q3.zip", "num.txt"] == ("2021q3", False, 0) and report["y/2030q1.zip", "num.txt"] == ("2030q1", False, 0)
    # num: the header line as data, '2021', '1,234', 30 February and 'NaN' do not fit; sub: a bare year, '-7' and 'x'.
    assert {tuple(r) for r in raw_table_unparseable(spark, run).collect()} == {("num", 2 * 14, 2 * 6), ("sub", 2 * 5, 2 * 3), ("pre", 0, 0), ("tag", 0, 0)}


def test_loaded_values(spark):
    run = new_run_dir(spark, "test_raw_values")
    extract_archives(archives(spark).limit(1), f"{run}/extracted").write.parquet(f"{run}/manifest")
    load_raw_tables(spark, spark.read.parquet(f"{run}/manifest"), f"{run}/tables").collect()
    day = dt.date(2021, 12, 31)
    got = sorted((r["adsh"] or "", r["tag"] or "", str(r["ddate"]), str(r["value"]), r["unfit"] or []) for r in spark.read.parquet(f"{run}/tables/num").collect())
    assert got == sorted([("a", "T", str(day), "1.0", [])] * 2 + [(" ", " ", "None", "None", []), ("", "", "None", "None", []), ("adsh", "tag", "None", "None", ["ddate", "value"]),
                         ("a", "T", "None", "None", ["ddate", "value"]), ("a", "T", str(day), "5.0", []), ("a", "T", "None", "None", ["ddate", "value"]),
                         ("a", "T", "None", "None", []), ("short", "", "None", "None", []), ("a", "T", str(day), "7.0", [])])
    assert sorted((r["cik"] or 0, r["adsh"] or "") for r in spark.read.parquet(f"{run}/tables/sub").collect()) == [(0, ""), (0, "b"), (7, "a")]
