import datetime as dt
import io
import os
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq

from ledgerline.plans.archive_loads import archive_facts
from ledgerline.schemas import STATEMENT_FACT_COLUMNS
from ledgerline.session import new_run_dir
from ledgerline.streaming import archive_stream, auto_ingest, incremental
from tests.bags import assert_same_bag
from tests.test_archives import NUM_A, PRE_A, SUB_A, SUB_B, NUM_B, PRE_B, TICKERS, _zip

LANDED = pa.schema([("path", pa.string()), ("arrived_at", pa.timestamp("us")), ("line_no", pa.int64()),
                    ("line", pa.string())])


def _drop(folder: str, name: str, table: pa.Table, order: int) -> None:
    folder = folder.removeprefix("file:")
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    pq.write_table(table, path)
    os.utime(path, (1_700_000_000 + order, 1_700_000_000 + order))


def _delivery(path, at, lines):
    return pa.table({"path": [path] * len(lines), "arrived_at": [at] * len(lines),
                     "line_no": list(range(1, len(lines) + 1)), "line": lines}, schema=LANDED)


T1, T2, T3 = dt.datetime(2022, 1, 5), dt.datetime(2022, 1, 9), dt.datetime(2022, 4, 2)
NUM_HEADER = "adsh\ttag\tversion\tcoreg\tddate\tqtrs\tuom\tvalue"
# Made-up landed files: a number file, a second delivery of it (to be ignored),
# a filing file, and a later number file with a reordered header and a repeat.
DELIVERIES = [
    ("d1.parquet", _delivery("landing/a/2021q4_00_num.txt", T1,
                             [NUM_HEADER, "a-1\tAssets\tv\t\t20211231\t0\tUSD\t10", "a-1\tDebt\tv\tX\t20211231\t0\tUSD\t"])),
    ("d2.parquet", _delivery("landing/a/2021q4_00_sub.txt", T1,
                             ["adsh\tcik\tname\tform\tperiod\tfy\tfp\tfiled", "a-1\t 42 \tAcme\t10-K\t20211231\t2021\tFY\t20220105"])),
    ("d3.parquet", _delivery("landing/a/2021q4_00_num.txt", T2, [NUM_HEADER, "a-1\tAssets\tv\t\t20211231\t0\tUSD\t99"])),
    ("d4.parquet", pa.concat_tables([
        _delivery("landing/b/2022q1_00_num.txt", T3,
                  ["Value\tADSH\ttag\tversion\tcoreg\tddate\tqtrs\tuom", "7\tb-1\tAssets\tv\t\t20220331\t0\tUSD"]),
        _delivery("landing/b/2022q1_00_num.txt", T3,
                  ["Value\tADSH\ttag\tversion\tcoreg\tddate\tqtrs\tuom", "7\tb-1\tAssets\tv\t\t20220331\t0\tUSD"]),
        _delivery("landing/b/notes.txt", T3, ["ignored"]),
    ])),
]
EXPECTED_NUM = [
    ("landing/a/2021q4_00_num.txt", 2, "a-1", "Assets", "v", None, "20211231", "0", "USD", "10"),
    ("landing/a/2021q4_00_num.txt", 3, "a-1", "Debt", "v", "X", "20211231", "0", "USD", None),
    ("landing/b/2022q1_00_num.txt", 2, "b-1", "Assets", "v", None, "20220331", "0", "USD", "7"),
]


def test_auto_ingest_survives_restart_and_loads_each_path_once(spark):
    run = new_run_dir(spark, "test_auto_ingest")
    landing, layout = f"{run}/landing", auto_ingest.IngestLayout(f"{run}/out")
    for i, (name, table) in enumerate(DELIVERIES[:2]):
        _drop(landing, name, table, i)
    stream = auto_ingest.landed_lines_stream(spark, landing, max_files_per_trigger=1)
    auto_ingest.start_ingest(stream, layout).awaitTermination()
    first = [tuple(r) for r in auto_ingest.read_ingested(spark, layout, "num").collect()]
    assert_same_bag(first, EXPECTED_NUM[:2], label="before restart")
    for i, (name, table) in enumerate(DELIVERIES[2:], start=2):
        _drop(landing, name, table, i)
    stream = auto_ingest.landed_lines_stream(spark, landing, max_files_per_trigger=1)
    auto_ingest.start_ingest(stream, layout).awaitTermination()
    got = [tuple(r) for r in auto_ingest.read_ingested(spark, layout, "num").collect()]
    assert_same_bag(got, EXPECTED_NUM, label="after restart")
    subs = [tuple(r) for r in auto_ingest.read_ingested(spark, layout, "sub").collect()]
    assert subs == [("landing/a/2021q4_00_sub.txt", 2, "a-1", " 42 ", "Acme", "10-K", "20211231", "2021", "FY",
                     "20220105")]
    status = auto_ingest.ingest_status(spark, layout)
    assert status.filter("table = 'num'").groupBy().sum("files").first()[0] == 2
    assert status.filter("table = 'num'").groupBy().sum("rows").first()[0] == 3


def test_replayed_micro_batch_is_idempotent(spark):
    run = new_run_dir(spark, "test_replay")
    layout = auto_ingest.IngestLayout(f"{run}/out")
    batch = spark.createDataFrame(DELIVERIES[0][1].to_pylist(), auto_ingest.LANDED_LINE)
    auto_ingest.ingest_batch(batch, 0, layout)
    auto_ingest.ingest_batch(batch, 0, layout)
    got = [tuple(r) for r in auto_ingest.read_ingested(spark, layout, "num").collect()]
    assert_same_bag(got, EXPECTED_NUM[:2], label="replay")


def test_archive_stream_matches_batch_after_restart(spark):
    good = _zip({"sub.txt": SUB_A, "num.txt": NUM_A, "pre.txt": PRE_A})
    odd = _zip({"sub.txt": SUB_B, "num.txt": NUM_B, "pre.txt": PRE_B})
    rows = [("a/2021q4_00.zip", good), ("a/2022q4_01.zip", odd), ("a/2021q3_02.zip", good[:100])]
    run = new_run_dir(spark, "test_archive_stream")
    landing, layout = f"{run}/landing", archive_stream.ArchiveStreamLayout(f"{run}/out")
    schema = pa.schema([("path", pa.string()), ("modification_time", pa.timestamp("us")),
                        ("length", pa.int64()), ("content", pa.binary())])

    def drop(i):
        p, c = rows[i]
        _drop(landing, f"arch{i}.parquet", pa.table({"path": [p], "modification_time": [T1], "length": [len(c)],
                                                    "content": [c]}, schema=schema), i)

    ticker = spark.createDataFrame(TICKERS, "ticker string, cik string")
    drop(0)
    archive_stream.start_archive_stream(
        archive_stream.landed_archives_stream(spark, landing, max_files_per_trigger=1), ticker, layout
    ).awaitTermination()
    drop(1), drop(2)
    archive_stream.start_archive_stream(
        archive_stream.landed_archives_stream(spark, landing, max_files_per_trigger=1), ticker, layout
    ).awaitTermination()
    got = [tuple(r) for r in archive_stream.read_stream_facts(spark, layout).collect()]
    all_archives = spark.createDataFrame(rows, "path string, content binary")
    expected, _ = archive_facts(all_archives, ticker)
    assert_same_bag(got, [tuple(r) for r in expected.select(*STATEMENT_FACT_COLUMNS).collect()], label="stream")
    unusable = {r["path"] for r in spark.read.parquet(layout.unusable).collect()}
    assert unusable == {"a/2021q3_02.zip"}


def test_quarter_reload_replaces_only_its_quarter(spark, small_dir):
    num = spark.read.parquet(f"{small_dir}/num.parquet")
    quarters = [r[0] for r in num.select("batch").distinct().orderBy("batch").limit(2).collect()]
    target = f"{new_run_dir(spark, 'test_quarters')}/num"
    incremental.load_quarters(num, target, [quarters[0], quarters[1], quarters[0], quarters[0]])
    got = [tuple(r) for r in spark.read.parquet(target).select(*num.columns).collect()]
    expected = [tuple(r) for r in num.filter(num.batch.isin(quarters)).collect()]
    assert_same_bag(got, expected, label="quarter reloads")


def test_two_deliveries_in_one_micro_batch_keep_the_first(spark):
    run = new_run_dir(spark, "test_same_batch")
    layout = auto_ingest.IngestLayout(f"{run}/out")
    rows = DELIVERIES[2][1].to_pylist() + DELIVERIES[0][1].to_pylist()
    batch = spark.createDataFrame(rows, auto_ingest.LANDED_LINE)
    auto_ingest.ingest_batch(batch, 0, layout)
    got = [tuple(r) for r in auto_ingest.read_ingested(spark, layout, "num").collect()]
    assert_same_bag(got, EXPECTED_NUM[:2], label="same batch")


def test_replayed_archive_batch_is_idempotent(spark):
    good = _zip({"sub.txt": SUB_A, "num.txt": NUM_A, "pre.txt": PRE_A})
    batch = spark.createDataFrame([("a/2021q4_00.zip", T1, len(good), good)], archive_stream.ARCHIVE_ROW)
    ticker = spark.createDataFrame(TICKERS, "ticker string, cik string")
    layout = archive_stream.ArchiveStreamLayout(f"{new_run_dir(spark, 'test_archive_replay')}/out")
    archive_stream.process_archive_batch(batch, 0, ticker, layout)
    once = sorted(map(repr, archive_stream.read_stream_facts(spark, layout).collect()))
    archive_stream.process_archive_batch(batch, 0, ticker, layout)
    assert sorted(map(repr, archive_stream.read_stream_facts(spark, layout).collect())) == once
    archive_stream.process_archive_batch(batch, 1, ticker, layout)  # a later batch naming the same path
    assert sorted(map(repr, archive_stream.read_stream_facts(spark, layout).collect())) == once


def test_failed_quarter_load_keeps_previous_content(spark, small_dir):
    import pytest
    from pyspark.sql import functions as F

    num = spark.read.parquet(f"{small_dir}/num.parquet")
    quarter = num.select("batch").orderBy("batch").first()[0]
    target = f"{new_run_dir(spark, 'test_failed_load')}/num"
    incremental.load_quarter(num, target, quarter)
    before = sorted(map(repr, spark.read.parquet(target).collect()))
    # A source that fails while the new files are being written.
    broken = num.withColumn("value", F.when(F.col("adsh").isNotNull(), F.raise_error(F.lit("load failed"))))
    with pytest.raises(Exception):
        incremental.load_quarter(broken, target, quarter)
    assert sorted(map(repr, spark.read.parquet(target).collect())) == before


def test_late_file_with_an_old_timestamp_is_still_ingested(spark):
    run = new_run_dir(spark, "test_late_file")
    landing, layout = f"{run}/landing", auto_ingest.IngestLayout(f"{run}/out")
    _drop(landing, "new.parquet", DELIVERIES[3][1], 30 * 86400)   # taken first
    stream = auto_ingest.landed_lines_stream(spark, landing, max_files_per_trigger=1)
    auto_ingest.start_ingest(stream, layout).awaitTermination()
    _drop(landing, "late.parquet", DELIVERIES[0][1], 0)           # a month older than the first
    stream = auto_ingest.landed_lines_stream(spark, landing, max_files_per_trigger=1)
    auto_ingest.start_ingest(stream, layout).awaitTermination()
    got = [tuple(r) for r in auto_ingest.read_ingested(spark, layout, "num").collect()]
    assert_same_bag(got, [EXPECTED_NUM[2], *EXPECTED_NUM[:2]], label="late file")
