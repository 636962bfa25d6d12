"""Loads of tables that are empty or lack some kind of row. All rows are made up."""

import datetime as dt

from ledgerline.plans import landed_loads, load_audit, statements
from ledgerline.schemas import LANDED_LINE, STATEMENT_FACT
from ledgerline.session import new_run_dir


def test_two_deliveries_of_a_ticker_file_are_told_apart(spark):
    first, second = dt.datetime(2022, 1, 1), dt.datetime(2022, 2, 1)
    lines = [("a/ticker.txt", first, 1, "ab\t1"), ("a/ticker.txt", first, 1, "ab\t1"), ("a/ticker.txt", second, 1, "ab\t1"), ("a/x.txt", first, 1, "x")]
    got = landed_loads.ticker_lines(spark.createDataFrame(lines, LANDED_LINE)).collect()
    assert sorted(map(tuple, got)) == [("a/ticker.txt", first, 1, "ab", "1"), ("a/ticker.txt", second, 1, "ab", "1")]


def test_export_load_without_a_good_record(spark):
    run = new_run_dir(spark, "test_no_exports")
    spark.createDataFrame([("exports/a/cash_flow.csv", dt.datetime(2022, 1, 1), 2, "too,few")], LANDED_LINE).write.parquet(f"{run}/landed_files.parquet")
    loaded = landed_loads.tolerant_csv_load(spark, run)
    assert loaded.collect() == [] and loaded.columns[:3] == ["path", "line_no", "statement"]


def test_a_statement_without_facts_is_an_empty_table(spark):
    fact = ("BS", "t", "1", "n", dt.date(2021, 1, 1), 2021, "FY", "Assets", 1.0, "USD", "2021q1")
    for rows in ([fact], []):
        folder = statements.write_statement_tables(spark.createDataFrame(rows, STATEMENT_FACT), f"{new_run_dir(spark, 'test_tables')}/t")
        for stmt in statements.STATEMENTS:
            own = spark.read.parquet(f"{folder}/stmt={stmt}")
            assert own.count() == (len(rows) if stmt == "BS" else 0) and {"ticker", "value", "unit"} <= set(own.columns)
        assert [r["rows"] for r in load_audit.stored_table_figures(spark, folder).collect()] == [len(rows), 0, 0]
