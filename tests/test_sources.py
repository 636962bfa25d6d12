# All rows in these tests are made up for the tests.
import datetime as dt
import json
import os

import pytest

from ledgerline.operators.unions import union_all
from ledgerline.session import new_run_dir
from ledgerline.sources.sinks import materialize, write_csv, write_table
from ledgerline.sources.text_files import read_ticker_file, read_tsv, select_quarter


def _local(path):
    p = path.removeprefix("file:")
    os.makedirs(os.path.dirname(p), exist_ok=True)
    return p


def test_read_tsv_normalises_headers(spark):
    path = _local(f"{new_run_dir(spark, 'tsv')}/sub.txt")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('﻿ ADSH \tName\n x-1 \t"quoted"\n')
    df = read_tsv(spark, path)
    assert df.columns == ["adsh", "name"]
    assert [tuple(r) for r in df.collect()] == [(" x-1 ", '"quoted"')]
    with pytest.raises(Exception):
        read_tsv(spark, path + ".missing").collect()


def test_ticker_file_missing_is_empty(spark):
    path = _local(f"{new_run_dir(spark, 'tick')}/ticker.txt")
    with open(path, "w") as fh:
        fh.write("abc\t 0001 \nxyz\t2\n")
    assert [tuple(r) for r in read_ticker_file(spark, path).collect()] == [("abc", " 0001 "), ("xyz", "2")]
    assert read_ticker_file(spark, path + ".missing").count() == 0
    assert read_ticker_file(spark, None).columns == ["ticker", "cik"]


def test_csv_sink_writes_header_and_reads_back(spark):
    df = spark.createDataFrame([("a,b", dt.date(2021, 12, 31), None)], "t string, d date, v double")
    path = f"{new_run_dir(spark, 'csv')}/out"
    write_csv(df, path)
    back = spark.read.option("header", True).schema("t string, d date, v double").csv(path)
    assert [tuple(r) for r in back.collect()] == [("a,b", dt.date(2021, 12, 31), None)]


def test_select_quarter_rejects_out_of_range(spark):
    df = spark.createDataFrame([("2021q3",), ("2021q4",)], "batch string")
    assert select_quarter(df, 2021, 4).count() == 1
    with pytest.raises(ValueError):
        select_quarter(df, 2008, 1)
    with pytest.raises(ValueError):
        select_quarter(df, 2021, 5)


def test_table_write_materialize_and_union_all(spark):
    df = spark.createDataFrame([(1,)], "n int")
    write_table(df, "ledger_test_table", mode="overwrite", created_at=dt.datetime(2025, 1, 1))
    assert spark.table("ledger_test_table").first().created_at == dt.datetime(2025, 1, 1)
    assert materialize(df, "ledger_test_view").count() == 1 and spark.catalog.tableExists("ledger_test_view")
    assert union_all(df, df, df).count() == 3
