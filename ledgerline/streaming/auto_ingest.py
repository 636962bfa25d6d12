"""Continuous ingest of landed tab-separated number and filing files.

The input is a stream of landed lines ``(path, arrived_at, line_no, line)``.
Each micro-batch keeps the first delivery of every ``*num.txt`` and
``*sub.txt`` path not loaded before, maps fields by the delivery's header
line and appends the rows to the number and filing tables. Both tables are
partitioned by micro-batch; one that is replayed after a crash overwrites
exactly the partition it wrote before, so reloads are idempotent. A ledger of loaded paths makes a later delivery under the same
path a no-op.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.schemas import LANDED_LINE
from ledgerline.session import new_run_dir
from ledgerline.sources.sinks import write_partitioned
from ledgerline.sources.landed import header_positions, tab_fields
from ledgerline.streaming.ordered_table import load_in_order
from ledgerline.tables import read_if_written, table_path

NUMBER_FIELDS = ["adsh", "tag", "version", "coreg", "ddate", "qtrs", "uom", "value"]
FILING_FIELDS = ["adsh", "cik", "name", "form", "period", "fy", "fp", "filed"]
#: Most files that one trigger takes.
FILES_PER_TRIGGER = 1000
#: The file source skips files that are this much older than the newest one taken; a thousand years is never.
NO_AGE_LIMIT = "365000d"
TARGETS = {"num": ("num.txt", NUMBER_FIELDS), "sub": ("sub.txt", FILING_FIELDS)}


@dataclass
class IngestLayout:
    """Folders of one ingest: the two tables, the ledger, progress and checkpoint."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def ledger(self) -> str:
        return f"{self.root}/_loaded_files"

    @property
    def progress(self) -> str:
        return f"{self.root}/_progress"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def parse_deliveries(lines: DataFrame, fields: list[str]) -> DataFrame:
    """Data lines of the given deliveries as ``path, line_no, *fields`` (text, '' as NULL)."""
    headers = lines.filter(F.col("line_no") == 1).select(
        "path", "arrived_at", F.struct(*[p.alias(f) for p, f in zip(header_positions(F.col("line"), fields),
                                                                     fields)]).alias("_pos"))
    data = lines.filter((F.col("line_no") > 1) & (F.col("line") != ""))
    joined = data.join(headers, ["path", "arrived_at"], "inner").withColumn("_f", tab_fields(F.col("line")))
    cols = [F.nullif(F.when(F.col(f"_pos.{f}") > 0, F.try_element_at(F.col("_f"), F.col(f"_pos.{f}"))),
                     F.lit("")).alias(f) for f in fields]
    return joined.select("path", "line_no", *cols)


def _loaded_paths(spark: SparkSession, layout: IngestLayout, epoch: int) -> DataFrame:
    ledger = read_if_written(spark, layout.ledger, "path string, epoch int")
    return ledger.filter(F.col("epoch") < epoch).select("path").distinct()


def ingest_batch(batch: DataFrame, epoch: int, layout: IngestLayout) -> None:
    """Load one micro-batch of landed lines (idempotent for a given epoch).

    The deliveries to load are decided once per table: the first delivery of
    each matching path not loaded by an earlier epoch. That list is bounded by
    the files in one trigger, so it is collected and reused for the data
    write, the ledger and the progress row.
    """
    spark = batch.sparkSession
    lines = batch.select("path", "arrived_at", "line_no", "line").dropDuplicates().persist()
    try:
        done = _loaded_paths(spark, layout, epoch)
        for name, (suffix, fields) in TARGETS.items():
            mine = lines.filter(F.col("path").endswith(suffix))
            first = mine.groupBy("path").agg(F.min("arrived_at").alias("arrived_at"))
            fresh = [tuple(r) for r in first.join(done, "path", "left_anti").collect()]
            n_rows = 0
            if fresh:
                deliveries = spark.createDataFrame(fresh, "path string, arrived_at timestamp_ntz")
                chosen = mine.join(F.broadcast(deliveries), ["path", "arrived_at"], "left_semi")
                write_partitioned(parse_deliveries(chosen, fields).withColumn("micro_batch", F.lit(epoch)), layout.table(name),
                                  ["micro_batch"], mode="overwrite", dynamic_overwrite=True)
                # Files with a header only leave no table.
                n_rows = read_if_written(spark, layout.table(name), "line_no bigint, micro_batch int").filter(
                    F.col("micro_batch") == epoch).count()
                ledger = [(p, a, epoch, name) for p, a in fresh]
                spark.createDataFrame(ledger, "path string, arrived_at timestamp_ntz, epoch int, table string") \
                    .write.mode("append").parquet(layout.ledger)
            spark.createDataFrame([(epoch, name, len(fresh), n_rows)],
                                  "epoch bigint, table string, files bigint, rows bigint") \
                .write.mode("append").parquet(layout.progress)
    finally:
        lines.unpersist()


def start_ingest(lines_stream: DataFrame, layout: IngestLayout, available_now: bool = True,
                 processing_time: str | None = None) -> StreamingQuery:
    """Start the ingest stream; ``available_now`` takes everything present and stops."""
    writer = (lines_stream.writeStream.foreachBatch(lambda df, epoch: ingest_batch(df, epoch, layout))
              .option("checkpointLocation", layout.checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def landed_lines_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                        max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Stream of landed lines from Parquet files arriving in ``folder`` (oldest first).

    A backlog is taken in triggers of at most ``max_files_per_trigger`` files. Files are taken whatever their
    age, since late deliveries can carry old timestamps. The checkpoint's record of seen files grows with the
    number of files, not their size.
    """
    reader = spark.readStream.schema(LANDED_LINE).option("pathGlobFilter", file_glob).option("maxFileAge", NO_AGE_LIMIT)
    return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(folder)


def ingest_status(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    """Files and rows taken per trigger and table (replayed triggers counted once)."""
    progress = spark.read.parquet(layout.progress).groupBy("epoch", "table").agg(
        F.max("files").alias("files"), F.max("rows").alias("rows"))
    return progress.orderBy("epoch", "table")


def read_ingested(spark: SparkSession, layout: IngestLayout, name: str) -> DataFrame:
    fields = TARGETS[name][1]
    schema = ", ".join(["path string", "line_no bigint", *[f"{f} string" for f in fields], "micro_batch int"])
    return read_if_written(spark, layout.table(name), schema).select("path", "line_no", *fields)


def ingest_table(spark: SparkSession, table: str, layout: IngestLayout, deliveries_per_batch: int = FILES_PER_TRIGGER,
                 batches: int | None = None) -> None:
    """Ingest a stored table of landed lines in the order in which the files arrived."""
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LANDED_LINE)
    load_in_order(spark, table, schema, ("arrived_at", "path"), deliveries_per_batch, layout.root,
                  lambda lines, epoch: ingest_batch(lines, epoch, layout), batches)


def auto_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the landed lines table as a stream, run until caught up, return the number table."""
    layout = IngestLayout(new_run_dir(spark, "auto_ingest"))
    ingest_table(spark, table_path(tables_dir, "landed_files"), layout)
    return read_ingested(spark, layout, "num")


def _ingest_sql(suffix: str, fields: list[str]) -> str:
    picks = ", ".join(
        f"nullif(CASE WHEN list_position(h, '{f}') > 0 THEN f[list_position(h, '{f}')] END, '') AS {f}"
        for f in fields)
    return f"""
WITH l AS (SELECT DISTINCT * FROM landed_files WHERE path LIKE '%{suffix}'),
firsts AS (SELECT path, min(arrived_at) AS arrived_at FROM l GROUP BY path),
chosen AS (SELECT l.* FROM l JOIN firsts USING (path, arrived_at)),
heads AS (SELECT path, arrived_at,
                 list_transform(string_split(regexp_replace(line, '\\r$', ''), chr(9)),
                                lambda x: lower(trim(replace(x, chr(65279), '')))) AS h
          FROM chosen WHERE line_no = 1),
rows AS (SELECT c.path, c.line_no, string_split(regexp_replace(c.line, '\\r$', ''), chr(9)) AS f, heads.h
         FROM chosen c JOIN heads USING (path, arrived_at) WHERE c.line_no > 1 AND c.line <> '')
SELECT path, line_no, {picks} FROM rows
"""


AUTO_INGEST_NUMBERS_SQL = _ingest_sql("num.txt", NUMBER_FIELDS)
AUTO_INGEST_FILINGS_SQL = _ingest_sql("sub.txt", FILING_FIELDS)
