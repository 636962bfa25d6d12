import io
import zipfile

import pyarrow.parquet as pq
import pytest

from ledgerline.plans import archive_loads
from ledgerline.plans.archive_loads import archive_facts, extract_archives, load_raw_tables
from ledgerline.schemas import STATEMENT_FACT_COLUMNS
from ledgerline.session import new_run_dir
from ledgerline.sources.archives import archive_files, archive_member_status
from ledgerline.tables import read_table
from tests.bags import assert_same_bag
from tests.conftest import data_dir
from tests.brute_force import archive_facts as brute_force_facts


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


# Made-up filings for the test: one tidy archive, one with a byte-order mark,
# CRLF line ends, upper-case padded headers and reordered columns, one truncated
# archive and one without its presentation member.
SUB_A = b"adsh\tcik\tname\tform\tperiod\tfy\tfp\tfiled\nx-1\t0000777\tNorth Co\t10-K\t20211231\t2021.0\tFY\t20220110\nx-2\t888\tSouth Co\t10-Q\t2021\t\tQ3\t20211101\n"
NUM_A = b"adsh\ttag\tversion\tcoreg\tddate\tqtrs\tuom\tvalue\nx-1\tAssets\tv\t\t20211231\t0\tUSD\t100\nx-1\tAssets\tv\t\t20201231\t0\tUSD\t1.5E2\nx-2\tRevenues\tv\t\t20210930\t1\tUSD\tabc\nx-2\tNetIncomeLoss\tv\t\t20210930\t1\tUSD\t-7\nx-9\tAssets\tv\t\t20211231\t0\tUSD\t5\n"
PRE_A = b"adsh\treport\tline\tstmt\ttag\tversion\tplabel\nx-1\t1\t1\tBS\tAssets\tv\tAssets\nx-1\t1\t2\tbs\tAssets\tv\tAssets again\nx-2\t2\t1\tIs\tNetIncomeLoss\tv\tNet\nx-2\t2\t2\tEQ\tNetIncomeLoss\tv\tNet\nx-9\t1\t1\tBS\tAssets\tv\tA\n"
SUB_B = "﻿CIK \t ADSH\tName\tform\tperiod\tfy\tfp\tfiled\r\n777\ty-1\tNorth Co\t10-K\t20221231\t2022\tFY\t20230110\r\n\r\n".encode()
NUM_B = "﻿ADSH\t Tag\tVersion\tcoreg\tDDATE\tqtrs\tUOM\tValue \r\ny-1\tAssets\tv\t\t20221231\t0\tUSD\t 42 \r\ny-1\tLiabilities\tv\t\t20221231\t0\tUSD\tNaN\r\n".encode()
PRE_B = "﻿adsh\treport\tline\tstmt\ttag\tversion\tplabel\r\ny-1\t1\t1\tBS\tAssets\tv\tA\r\ny-1\t1\t2\tBS\tLiabilities\tv\tL\r\n".encode()
TICKERS = [("nrth", " 777 "), ("nrtw", "0000000777"), ("sth", "999")]


@pytest.fixture(scope="module")
def crafted(spark):
    good = _zip({"sub.txt": SUB_A, "num.txt": NUM_A, "pre.txt": PRE_A, "tag.txt": b"tag\tversion\nAssets\tv\n"})
    odd = _zip({"sub.txt": SUB_B, "num.txt": NUM_B, "pre.txt": PRE_B})
    truncated = good[: len(good) // 2]
    no_pre = _zip({"sub.txt": SUB_A, "num.txt": NUM_A})
    rows = [("landing/a/2021q4_00.zip", good), ("landing/a/2022Q4_01.zip", odd),
            ("landing/a/2021q3_02.zip", truncated), ("landing/a/2021q2_03.zip", no_pre)]
    archives = spark.createDataFrame(rows, "path string, content binary")
    ticker = spark.createDataFrame(TICKERS, "ticker string, cik string")
    return rows, archives, ticker


def test_archive_facts_match_brute_force_on_crafted_archives(spark, crafted):
    rows, archives, ticker = crafted
    facts, problems = archive_facts(archives, ticker)
    facts = facts.select(*STATEMENT_FACT_COLUMNS)
    expected = brute_force_facts(rows, TICKERS)
    assert_same_bag([tuple(r) for r in facts.collect()], expected, label="crafted archives")
    bad = {r["path"] for r in problems.collect()}
    assert bad == {"landing/a/2021q3_02.zip", "landing/a/2021q2_03.zip"}
    # two presentation lines multiply, and both tickers of company 777 attach
    assert sum(1 for r in expected if r[7] == "Assets" and r[2] == "777" and r[10] == "2021q4") == 8


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_archive_facts_match_brute_force_on_landed_archives(spark, scale):
    base = data_dir(scale)
    table = pq.read_table(f"{base}/archives.parquet").to_pylist()
    tickers = [(r["ticker"], r["cik"]) for r in pq.read_table(f"{base}/ticker.parquet").to_pylist()]
    expected = brute_force_facts([(r["path"], r["content"]) for r in table], tickers)
    facts, _ = archive_facts(read_table(spark, base, "archives"), read_table(spark, base, "ticker"))
    facts = facts.select(*STATEMENT_FACT_COLUMNS)
    assert_same_bag([tuple(r) for r in facts.collect()], expected, label=scale)


def test_raw_load_reports_each_member(spark, crafted):
    rows, archives, _ = crafted
    run = new_run_dir(spark, "test_raw")
    manifest = extract_archives(archives, f"{run}/extracted")
    manifest.write.parquet(f"{run}/manifest")
    manifest = spark.read.parquet(f"{run}/manifest")
    loaded = load_raw_tables(spark, manifest, f"{run}/tables")
    counts = {r["table"]: r["rows"] for r in loaded.groupBy("table").sum("rows")
              .withColumnRenamed("sum(rows)", "rows").collect()}
    # data lines of sub in the tidy archive, the odd one and the no-pre one
    assert counts["sub"] == 2 + 1 + 2
    assert counts["num"] == 5 + 2 + 5
    assert counts["pre"] == 5 + 2
    status = {(r["path"], r["member"]): r["ok"] for r in manifest.collect()}
    assert status[("landing/a/2021q3_02.zip", "num.txt")] is False
    assert status[("landing/a/2021q2_03.zip", "pre.txt")] is False
    assert status[("landing/a/2021q2_03.zip", "num.txt")] is True
    sub = spark.read.parquet(f"{run}/tables/sub")
    assert dict(sub.dtypes)["cik"] == "bigint"
    assert {r["cik"] for r in sub.collect()} == {777, 888}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_raw_tables_job_rows_equal_member_lines(spark, scale):
    base = data_dir(scale)
    report = archive_loads.raw_tables(spark, base).collect()
    table = pq.read_table(f"{base}/archives.parquet").to_pylist()
    for r in table:
        zf = zipfile.ZipFile(io.BytesIO(r["content"]))
        for member in ("sub.txt", "num.txt", "pre.txt", "tag.txt"):
            lines = [ln for ln in zf.read(member).decode().splitlines()[1:] if ln != ""]
            got = [x for x in report if x["path"] == r["path"] and x["member"] == member]
            assert len(got) == 1 and got[0]["success"] and got[0]["rows"] == len(lines), (member, got)


def test_raw_load_rejects_quarters_out_of_range(spark):
    archive = _zip({"sub.txt": SUB_A, "num.txt": NUM_A, "pre.txt": PRE_A, "tag.txt": b"tag\nAssets\n"})
    archives = spark.createDataFrame([("x/2008q4_00.zip", archive), ("x/2021q7_00.zip", archive),
                                      ("x/2021q1_00.zip", archive)], "path string, content binary")
    run = new_run_dir(spark, "test_raw_range")
    manifest = {(r["path"], r["member"]): r for r in extract_archives(archives, f"{run}/extracted").collect()}
    assert not manifest[("x/2008q4_00.zip", "sub.txt")]["ok"]
    assert not manifest[("x/2021q7_00.zip", "num.txt")]["ok"]
    assert manifest[("x/2021q1_00.zip", "num.txt")]["ok"] and manifest[("x/2021q1_00.zip", "num.txt")]["batch"] == "2021q1"


def test_strict_raw_load_fails_on_values_that_do_not_fit(spark, crafted):
    rows, archives, _ = crafted
    run = new_run_dir(spark, "test_raw_strict")
    manifest = extract_archives(archives, f"{run}/extracted")
    manifest.write.parquet(f"{run}/manifest")
    with pytest.raises(ValueError):
        load_raw_tables(spark, spark.read.parquet(f"{run}/manifest"), f"{run}/tables", strict=True)


def test_archive_files_give_the_same_facts_member_by_member(spark, crafted, tmp_path):
    rows, _, ticker = crafted
    damaged = bytearray(_zip({"sub.txt": SUB_A, "pre.txt": PRE_A, "num.txt": NUM_A}))
    damaged[damaged.rindex(b"num.txt", 0, damaged.index(b"PK\x01\x02")) + 20] ^= 255
    files = [*rows, ("landing/b 1/2021q4_00.zip", rows[0][1]), ("landing/c/2021q1.zip", bytes(damaged)), ("landing/c/2021q2.zip", b"no archive")]
    for path, content in files:
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(content)
    listed = archive_files(spark, str(tmp_path))
    assert listed.count() == len(files) and archive_member_status(listed).rdd.getNumPartitions() == 4 * len(files)
    facts = archive_loads.landed_file_facts(spark, str(tmp_path / "landing"), ticker, str(tmp_path / "out"))
    assert_same_bag([tuple(r) for r in facts.collect()], brute_force_facts([f for f in files if f[1] in (rows[0][1], rows[1][1])], TICKERS), label="files")
    unusable = {r["path"].split("landing/")[1]: r["reason"] for r in spark.read.parquet(f"{tmp_path}/out/unusable_archives").collect()}
    assert set(unusable) == {"a/2021q3_02.zip", "a/2021q2_03.zip", "c/2021q1.zip", "c/2021q2.zip"} and "damaged" in unusable["c/2021q1.zip"]
