"""Jobs over landed quarterly archives: statement facts and raw tables.

``archive_statement_facts`` reads the ``sub``, ``num`` and ``pre`` members of
every usable archive straight from the ZIP bytes and applies the statement
rules within each archive. ``raw_tables`` first extracts every member to one
folder per quarter (with a manifest), then loads the extracted files as lines
of text, which Spark splits across tasks however large a file is.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import finite_number, yyyymmdd_date
from ledgerline.plans.statements import read_statement_tables, statement_facts, write_statement_tables
from ledgerline.session import new_run_dir
from ledgerline.sources.sinks import write_partitioned
from ledgerline.sources.archives import (
    ARCHIVE_MEMBERS, MEMBER_COLUMNS, archive_files, archive_member_rows, batch_column, usable_archives,
)
from ledgerline.sources.zip_members import extract_batches
from ledgerline.tables import read_if_written, read_table

FACT_MEMBERS = ("sub.txt", "num.txt", "pre.txt")
FACT_MEMBER_COLUMNS = {"sub.txt": ["adsh", "cik", "name", "period", "fy", "fp"],
                       "num.txt": ["adsh", "tag", "uom", "value"],
                       "pre.txt": ["adsh", "tag", "stmt"]}


def archive_facts(archives: DataFrame, ticker: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Statement facts of every usable archive, and the list of unusable ones.

    Joins are scoped to the archive (its path is part of every join key).
    ``batch`` is the quarter named in the archive's file name; the archive
    path follows the declared columns as ``archive``.
    """
    ok, problems = usable_archives(archives, FACT_MEMBERS)
    return facts_of_usable(ok, ticker), problems


def facts_of_usable(archives: DataFrame, ticker: DataFrame) -> DataFrame:
    """Statement facts of archives that are known to be usable."""
    sub, num, pre = (archive_member_rows(archives, m, FACT_MEMBER_COLUMNS[m]) for m in FACT_MEMBERS)
    return statement_facts(sub, num.withColumn("batch", batch_column(F.col("archive"))), pre, ticker, scope=("archive",))


def landed_file_facts(spark: SparkSession, folder: str, ticker: DataFrame, out_dir: str) -> DataFrame:
    """Statement facts of all ZIP files below ``folder``, stored at ``out_dir`` beside the list of unusable archives.

    The check of each member is stored first, so no file is checked twice.
    """
    files = archive_files(spark, folder)
    usable_archives(files, FACT_MEMBERS)[1].write.mode("overwrite").parquet(f"{out_dir}/unusable_archives")
    unusable = spark.read.parquet(f"{out_dir}/unusable_archives")
    write_statement_tables(facts_of_usable(files.join(unusable, "path", "left_anti"), ticker), f"{out_dir}/tables")
    return read_statement_tables(spark, f"{out_dir}/tables")


def archive_statement_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statement facts from the landed archives, stored per statement by quarter."""
    archives, ticker = read_table(spark, tables_dir, "archives"), read_table(spark, tables_dir, "ticker")
    run = new_run_dir(spark, "archive_statement_facts")
    facts, problems = archive_facts(archives, ticker)
    problems.write.mode("overwrite").parquet(f"{run}/unusable_archives")
    write_statement_tables(facts, f"{run}/tables")
    return read_statement_tables(spark, f"{run}/tables")


def unusable_archive_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives (and members) that cannot feed the statement tables, with the reason."""
    _, problems = usable_archives(read_table(spark, tables_dir, "archives"), FACT_MEMBERS)
    return problems


def loaded_raw_table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the landed archives into fresh raw tables and count the rows of each table."""
    archives = read_table(spark, tables_dir, "archives")
    run = new_run_dir(spark, "raw_table_counts")
    extract_archives(archives, f"{run}/extracted").write.mode("overwrite").parquet(f"{run}/manifest")
    load_raw_tables(spark, spark.read.parquet(f"{run}/manifest"), f"{run}/tables")
    return raw_table_row_counts(spark, f"{run}/tables")


# Required header columns of each member for a raw load.
RAW_REQUIRED = {"sub.txt": ["adsh", "cik"], "num.txt": ["adsh", "tag", "value"],
                "pre.txt": ["adsh", "tag", "stmt"], "tag.txt": ["tag"]}
MANIFEST_DDL = ("batch string, path string, member string, target string, ok boolean, "
                "reason string, header string, header_line string, header_repeats bigint, bytes bigint")


def extract_archives(archives: DataFrame, out_root: str, members: Sequence[str] = ARCHIVE_MEMBERS,
                     required: dict | None = None, first_year: int = 2009, last_year: int = 2024) -> DataFrame:
    """Expand every member to ``out_root/batch=<yyyyqN>/<archive>/<member>``.

    Runs on executors, one task per archive, writing through Arrow's file
    systems (local, HDFS or object stores). Returns the manifest: one row per
    archive and member with the target file, whether it is loadable and why
    not, its normalised header, its header line as written and how often that line
    comes again as data, and its size. Call an action on it once.
    """
    req = dict(required if required is not None else RAW_REQUIRED)
    mem = list(members)
    return archives.select("path", "content").mapInArrow(
        lambda it: extract_batches(it, out_root, mem, req, first_year, last_year), MANIFEST_DDL)


# Declared types of the raw tables; other columns load as text.
RAW_TYPES = {
    "sub": {"cik": "bigint", "period": "date", "filed": "date"},
    "num": {"ddate": "date", "value": "double"},
    "pre": {},
    "tag": {},
}
_LOAD_COUNTS = "source_file string, rows bigint, typed_values bigint, unparseable bigint"


def _typed(text: F.Column, kind: str) -> F.Column:
    text = F.trim(text)
    if kind == "date":
        return yyyymmdd_date(text)
    if kind == "double":
        return finite_number(text)
    return F.when(text.rlike("^[0-9]+$"), text.try_cast(kind))


def read_extracted(files: DataFrame, header: str, table: str) -> DataFrame:
    """Data lines of extracted members that share one header, typed by header name.

    ``files`` is their part of the manifest. Every line with a character counts, also one of blanks and tabs only. ``unfit`` lists
    the columns whose text does not fit their declared type, which load as NULL; it is NULL where all fit.
    """
    spark, members = files.sparkSession, files.select("target", "header_line", "header_repeats").collect()
    # The header line is left out by its text. Where it comes again further down, it is data and is added from the manifest.
    own = {m["header_line"] for m in members}
    lines = (spark.read.option("lineSep", "\n").text([m["target"] for m in members])
             .select(F.col("_metadata.file_path").alias("source_file"), F.regexp_replace("value", "\r+$", "").alias("line"))
             .filter((F.col("line") != "") & ~F.col("line").isin(*own)))
    if repeated := [(m["target"], m["header_line"], m["header_repeats"]) for m in members if m["header_repeats"]]:
        again = spark.createDataFrame(repeated, "source_file string, line string, n long")
        lines = lines.unionAll(again.select("source_file", "line", F.explode(F.sequence(F.lit(1).cast("long"), "n"))).drop("col"))
    # Of columns that repeat a name, the first counts.
    fields, names = F.split("line", "\t", -1), header.split("\t")
    text = lines.select("source_file", *(
        (F.nullif(F.get(fields, names.index(c)), F.lit("")) if c in names else F.lit(None).cast("string")).alias(c)
        for c in MEMBER_COLUMNS[f"{table}.txt"]))
    kinds = RAW_TYPES[table]
    typed = {c: _typed(F.col(c), kind) for c, kind in kinds.items()}
    unfit = F.array_compact(F.array(*(F.when((F.trim(c) != "") & value.isNull(), c) for c, value in typed.items()), F.lit(None).cast("string")))
    return text.select("source_file", *(typed[c].alias(c) if c in typed else c for c in text.columns[1:]),
                       F.when(F.size(unfit) > 0, unfit).alias("unfit"))


def member_place(file: F.Column) -> F.Column:
    """Quarter, folder and name of an extracted member: unique, and the same however the file system is addressed."""
    return F.regexp_extract(file, r"([^/]+/[^/]+/[^/]+)$", 1)


def load_raw_tables(spark: SparkSession, manifest: DataFrame, tables_root: str, strict: bool = False) -> DataFrame:
    """Append the loadable extracted members to raw tables ``sub``, ``num``, ``pre``, ``tag`` (partitioned by ``batch``).

    Returns, for each source file with rows, ``table``, the rows loaded, the non-empty values in typed columns
    (``typed_values``) and those among them that did not fit and loaded as NULL (``unparseable``). With ``strict`` a table with
    any such value is not loaded and the load fails instead.
    """
    manifest = manifest.filter("ok")
    layouts = [tuple(r) for r in manifest.select("member", "header").distinct().orderBy("member", "header").collect()]
    counts = spark.createDataFrame([], f"table string, {_LOAD_COUNTS}")
    for table in RAW_TYPES:
        own = manifest.filter(F.col("member") == f"{table}.txt")
        parts = [read_extracted(own.filter(F.col("header") == header), header, table) for member, header in layouts if member == f"{table}.txt"]
        rows = reduce(DataFrame.unionByName, parts) if parts else None
        if rows is None or rows.isEmpty():  # header lines only
            continue
        if strict and (bad := rows.filter("unfit is not null").select("source_file").first()):
            raise ValueError(f"{table}: values that do not fit their type in {bad[0]}")
        write_partitioned(rows.withColumn("batch", F.regexp_extract("source_file", r"/batch=([^/]+)/", 1)), f"{tables_root}/{table}", ["batch"])
        # Counts come from the stored table, but only from what this load wrote: its quarters (partition pruning) and files.
        quarters = [r["batch"] for r in own.select("batch").distinct().collect()]
        unfit = F.coalesce(F.size("unfit"), F.lit(0))
        typed = sum((F.col(c).isNotNull().cast("int") for c in RAW_TYPES[table]), unfit) if RAW_TYPES[table] else F.lit(0)
        stored = (spark.read.parquet(f"{tables_root}/{table}").filter(F.col("batch").isin(quarters))
                  .join(own.select(member_place(F.col("target")).alias("place")), member_place(F.col("source_file")) == F.col("place"), "left_semi")
                  .groupBy("source_file").agg(F.count("*").alias("rows"), F.sum(typed).alias("typed_values"), F.sum(unfit).alias("unparseable")))
        counts = counts.unionByName(stored.withColumn("table", F.lit(table)))
    return counts


def raw_table_unparseable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the landed archives into fresh raw tables and report, per table, how many values did not fit their type."""
    run = new_run_dir(spark, "raw_table_unparseable")
    extract_archives(read_table(spark, tables_dir, "archives"), f"{run}/extracted").write.parquet(f"{run}/manifest")
    loaded = load_raw_tables(spark, spark.read.parquet(f"{run}/manifest"), f"{run}/tables")
    tables = spark.createDataFrame([(t,) for t in RAW_TYPES], "table_name string")
    return tables.join(loaded, F.col("table_name") == F.col("table"), "left").groupBy("table_name").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("typed_values", "unparseable")))


def raw_table_row_counts(spark: SparkSession, tables_root: str) -> DataFrame:
    """Row count of each raw table after a load."""
    parts = []
    for table in ("sub", "num", "pre", "tag"):
        parts.append(read_if_written(spark, f"{tables_root}/{table}", "source_file string")
                     .agg(F.count(F.lit(1)).alias("rows")).withColumn("table", F.lit(table)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table", "rows")


def raw_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load each landed archive into raw tables; report per archive member.

    Report columns: ``batch, path, member, success, rows``. A member that is
    missing, damaged or lacks required header columns fails alone.
    """
    archives = read_table(spark, tables_dir, "archives")
    run = new_run_dir(spark, "raw_tables")
    extract_archives(archives, f"{run}/extracted").write.mode("overwrite").parquet(f"{run}/manifest")
    manifest = spark.read.parquet(f"{run}/manifest")
    loaded = load_raw_tables(spark, manifest, f"{run}/tables")
    loaded.write.mode("overwrite").parquet(f"{run}/load_counts")
    raw_table_row_counts(spark, f"{run}/tables").write.mode("overwrite").parquet(f"{run}/table_counts")
    per_file = spark.read.parquet(f"{run}/load_counts").select(
        member_place(F.col("source_file")).alias("_file"), "rows")
    report = manifest.withColumn("_file", member_place(F.col("target"))).join(
        per_file, "_file", "left")
    name_batch = F.lower(F.regexp_extract(F.regexp_extract("path", r"([^/]*)$", 1), r"(\d{4}[qQ]\d)", 1))
    return report.select(
        F.coalesce(F.col("batch"), F.nullif(name_batch, F.lit(""))).alias("batch"), "path", "member",
        F.col("ok").alias("success"),
        F.when(F.col("ok"), F.coalesce(F.col("rows"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("rows"))
