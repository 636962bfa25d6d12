"""Loads and rankings keep every row, also on input that is out of the ordinary. All archives are made up."""

import datetime as dt
import io
import zipfile

from pyspark.sql import functions as F

from ledgerline.operators.ranking import global_row_number
from ledgerline.plans.archive_loads import loaded_raw_table_counts, raw_tables
from ledgerline.plans.filing_checks import DAYS_WITHOUT_FILINGS_BEFORE_SQL, days_without_filings_before
from ledgerline.plans.reshaping import ELEMENTS_BY_LATEST_DELIVERY_SQL, elements_by_latest_delivery
from ledgerline.sources.archives import archive_member_rows, batch_column
from ledgerline.sources.landed import quoted_field_count
from ledgerline.streaming.archive_stream import ArchiveStreamLayout, process_archive_batch, read_stream_facts
from ledgerline.streaming.incremental import load_quarter
from tests.bags import assert_same_bag

ARCHIVE = "path string, modification_time timestamp_ntz, length bigint, content binary"


def archive(value, extra="", **replaced):
    members = {
        "sub.txt": "adsh\tcik\tname\tform\tperiod\tfy\tfp\tfiled\na1\t7\tCo\t10-K\t20201231\t2020\tFY\t20210201\n",
        "num.txt": f"adsh\ttag\tversion\tcoreg\tddate\tqtrs\tuom\tvalue\na1\tAssets\tv\t\t20201231\t0\tUSD\t{value}\n{extra}",
        "pre.txt": "adsh\treport\tline\tstmt\ttag\tversion\tplabel\na1\t1\t1\tBS\tAssets\tv\tAssets\n"}
    members |= {f"{name}.txt": text for name, text in replaced.items()}
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as file:
        for name, text in members.items():
            file.writestr(name, text)
    return bytearray(out.getvalue())


def test_short_and_long_lines_are_kept(spark):
    lines = "a1\tShort\nb\tLong\tv\t\t20201231\t0\tUSD\t5\tsurplus\n\n" + "c\t" + "x" * 9_000_000 + "\nd\tLast\n"
    rows = archive_member_rows(spark.createDataFrame([("2025q1.zip", None, 1, archive(1, lines))], ARCHIVE), "num.txt").select(
        "adsh", F.length("tag").alias("n"), "value").collect()
    assert [tuple(r) for r in rows] == [("a1", 6, "1"), ("a1", 5, None), ("b", 4, "5"), ("c", 9_000_000, None), ("d", 4, None)]
    assert spark.range(1).select(batch_column(F.lit("x/2025Q1_02.zip"))).first()[0] == "2025q1"


def test_stream_keeps_archives_with_equal_names_and_takes_a_path_once(spark, tmp_path):
    layout = ArchiveStreamLayout(str(tmp_path))
    ticker = spark.createDataFrame([("co", "7")], "ticker string, cik string")
    day = lambda d: dt.datetime(2021, 1, d)
    batches = [[("p0/2021q1.zip", day(1), 1, archive(1)), ("p0/2021q1.zip", day(2), 1, archive(9))],
               [("p1/2021q1.zip", day(1), 1, archive(2)), ("p0/2021q1.zip", day(3), 1, archive(9))]]
    for epoch, rows in enumerate(batches):
        process_archive_batch(spark.createDataFrame(rows, ARCHIVE), epoch, ticker, layout)
    assert sorted(r["value"] for r in read_stream_facts(spark, layout).collect()) == [1, 2]


def test_row_numbers_with_other_columns_and_without_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = spark.range(300_000).select((F.col("id") * 7919 % 300_007).alias("k"), F.col("id").alias("other"))
        ranked = global_row_number(rows, [F.col("k").asc()], "n")
        wrong = ranked.agg(F.count(F.lit(1)), F.countDistinct("n"), F.min("n"), F.max("n")).first()
        assert tuple(wrong) == (300_000, 300_000, 1, 300_000)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_long_quoted_field(spark):
    long = "x" * 100_000 + '""' * 50_000
    lines = spark.createDataFrame([(f'a,"{long}",b',), (f'a,"{long},b',)], "line string")
    assert [tuple(r) for r in lines.select(*quoted_field_count(F.col("line"))).collect()][0] == (3, True)
    assert lines.select(quoted_field_count(F.col("line"))[1]).collect()[1][0] is False


def test_reloading_an_emptied_quarter_empties_it(spark, tmp_path):
    rows = spark.createDataFrame([("a", "2021q3"), ("b", "2021q4")], "v string, batch string")
    target = str(tmp_path / "t")
    for quarter in ("2021q3", "2021q4"):
        load_quarter(rows, target, quarter)
    load_quarter(rows.filter("v = 'b'"), target, "2021q3")
    assert [tuple(r) for r in spark.read.schema(rows.schema).parquet(target).collect()] == [("b", "2021q4")]


def test_ordered_values_and_days(spark, mid_dir, duck):
    for job, sql in ((elements_by_latest_delivery, ELEMENTS_BY_LATEST_DELIVERY_SQL), (days_without_filings_before, DAYS_WITHOUT_FILINGS_BEFORE_SQL)):
        assert_same_bag([tuple(r) for r in job(spark, mid_dir).collect()], duck.sql(sql).fetchall())


def test_raw_load_of_odd_members(spark, tmp_path):
    rows = [("p/2021q4 (1).zip", None, 1, archive(5, num="adsh\ttag\tvalue\ttag\na1\tAssets\t5\tsecond\n", pre="adsh\ttag\tstmt\n")),
            ("p/2021q3.zip", None, 1, archive(6, pre="adsh\ttag\tstmt\n"))]
    spark.createDataFrame(rows, ARCHIVE).write.parquet(str(tmp_path / "archives.parquet"))
    report = {(r["path"], r["member"]): (r["success"], r["rows"]) for r in raw_tables(spark, str(tmp_path)).collect()}
    for path, *_ in rows:
        assert report[path, "sub.txt"] == report[path, "num.txt"] == (True, 1) and report[path, "pre.txt"] == (True, 0)
        assert report[path, "tag.txt"] == (False, 0)
    counts = {r["table"]: r["rows"] for r in loaded_raw_table_counts(spark, str(tmp_path)).collect()}
    assert counts == {"sub": 2, "num": 2, "pre": 0, "tag": 0}
