"""Streams over stored tables: the same result for every step size, over stops, and however the table is stored. All files are made up."""

import datetime as dt

import pytest

from ledgerline.schemas import LANDED_LINE, STATEMENT_FACT_COLUMNS
from ledgerline.session import new_run_dir
from ledgerline.streaming import archive_stream, auto_ingest
from tests.bags import assert_same_bag
from tests.brute_force import archive_facts
from tests.test_archives import NUM_A, NUM_B, PRE_A, PRE_B, SUB_A, SUB_B, TICKERS, _zip
from tests.test_streaming import DELIVERIES, EXPECTED_NUM

GOOD = _zip({"sub.txt": SUB_A, "num.txt": NUM_A, "pre.txt": PRE_A})
OTHER = _zip({"sub.txt": SUB_B, "num.txt": NUM_B, "pre.txt": PRE_B})
HEADERS = _zip({"sub.txt": SUB_A, "num.txt": NUM_A.split(b"\n")[0] + b"\n", "pre.txt": PRE_A})
# In the order of their times; equal file names lie in different folders.
UPLOADS = [("z/2021q4.zip", GOOD), ("b/2021q4.zip", GOOD), ("a/2022q4.zip", OTHER), ("c/2021q3.zip", GOOD[:99]), ("d/2021q4.zip", b""),
           ("e/2021q4.zip", HEADERS), ("f/2021q4.zip", _zip({"sub.txt": SUB_A, "num.txt": NUM_A}))]
ROWS = [(path, dt.datetime(2022, 1, 1 + i // 2, i % 2), len(content), content) for i, (path, content) in enumerate(UPLOADS)]


def feed(spark, rows, path, files):
    spark.createDataFrame(rows[::-1], archive_stream.ARCHIVE_ROW).repartition(files).write.mode("append").parquet(path)
    return path


def facts_of(rows):
    return archive_facts([(r[0], r[3]) for r in rows if r[3] in (GOOD, OTHER, HEADERS)], TICKERS)


@pytest.mark.parametrize(("step", "files", "stop"), [(1, 1, 2), (3, 4, 1), (100, 2, None)])
def test_archives_are_taken_in_order_and_once(spark, step, files, stop):
    run = new_run_dir(spark, "test_ordered_archives")
    layout, ticker = archive_stream.ArchiveStreamLayout(f"{run}/out"), spark.createDataFrame(TICKERS, "ticker string, cik string")
    table = feed(spark, ROWS, f"{run}/feed", files)
    if stop:
        archive_stream.load_archive_table(spark, table, ticker, layout, step, batches=stop)
        assert archive_stream.stream_progress(spark, layout).count() == stop
    archive_stream.load_archive_table(spark, table, ticker, layout, step)
    expected = []
    for i in range(0, len(ROWS), step):
        part = ROWS[i:i + step]
        expected.append((i // step, len(part), sum(r[3] not in (GOOD, OTHER, HEADERS) for r in part), len(facts_of(part))))
    assert sorted(map(tuple, archive_stream.stream_progress(spark, layout).collect())) == expected
    # An archive that lands later, with an old time, is taken by the next run; one under a known path is not.
    late = [("late/2021q4.zip", dt.datetime(2020, 1, 1), len(GOOD), GOOD), ("z/2021q4.zip", dt.datetime(2023, 1, 1), len(OTHER), OTHER)]
    archive_stream.load_archive_table(spark, feed(spark, late, table, 1), ticker, layout, step)
    facts = archive_stream.read_stream_facts(spark, layout)
    assert_same_bag(list(map(tuple, facts.collect())), facts_of([*ROWS, late[0]]), label="facts")
    assert facts.columns == STATEMENT_FACT_COLUMNS


def test_small_micro_batches_are_loaded_together(spark):
    run = new_run_dir(spark, "test_archives_together")
    layout, ticker = archive_stream.ArchiveStreamLayout(f"{run}/out"), spark.createDataFrame(TICKERS, "ticker string, cik string")
    archive_stream.load_archive_table(spark, feed(spark, ROWS, f"{run}/feed", 2), ticker, layout, 2)
    progress = spark.read.parquet(layout.progress)
    assert progress.count() == 4 and progress.select("load").distinct().count() == 1


@pytest.mark.parametrize("step", [1, 100])
def test_landed_lines_from_any_files(spark, step):
    run = new_run_dir(spark, "test_ordered_lines")
    lines = spark.createDataFrame([r for _, t in DELIVERIES for r in t.to_pylist()], LANDED_LINE)
    lines.orderBy("line").repartition(5).write.parquet(f"{run}/landed_files.parquet")
    layout = auto_ingest.IngestLayout(f"{run}/out")
    auto_ingest.ingest_table(spark, f"{run}/landed_files.parquet", layout, step)
    assert_same_bag(list(map(tuple, auto_ingest.read_ingested(spark, layout, "num").collect())), EXPECTED_NUM, label="numbers")
    assert_same_bag(list(map(tuple, auto_ingest.auto_ingest(spark, run).collect())), EXPECTED_NUM, label="job")


def test_empty_tables(spark):
    run = new_run_dir(spark, "test_empty_streams")
    spark.createDataFrame([], LANDED_LINE).write.parquet(f"{run}/landed_files.parquet")
    spark.createDataFrame([], "ticker string, cik string").write.parquet(f"{run}/ticker.parquet")
    for name in ("archives", "archive_feed"):
        spark.createDataFrame([], archive_stream.ARCHIVE_ROW).write.parquet(f"{run}/{name}.parquet")
    for job in (auto_ingest.auto_ingest, archive_stream.streaming_statement_facts, archive_stream.archive_stream_progress):
        assert job(spark, run).collect() == []
