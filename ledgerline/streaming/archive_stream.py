"""Statement fact tables maintained continuously as quarter archives land.

Archives are rows of ``(path, modification_time, length, content)``, in files that land in a folder or in a stored table
that grows. Every load takes the archives of one or more micro-batches, applies the archive statement rules to each archive
alone and appends the facts to the statement tables, partitioned by statement, quarter and load. Writes use dynamic partition
overwrite, so a load replayed after a crash replaces exactly what it wrote before; a ledger of archive paths keeps each path
to one load.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType

from ledgerline.plans.archive_loads import FACT_MEMBERS, facts_of_usable
from ledgerline.schemas import STATEMENT_FACT, STATEMENT_FACT_COLUMNS
from ledgerline.session import new_run_dir
from ledgerline.sources.archives import usable_archives
from ledgerline.sources.sinks import write_partitioned
from ledgerline.streaming.auto_ingest import FILES_PER_TRIGGER, NO_AGE_LIMIT
from ledgerline.streaming.ordered_table import load_in_order
from ledgerline.tables import read_if_written, read_table, table_path

ARCHIVE_ROW = "path string, modification_time timestamp_ntz, length bigint, content binary"
UNUSABLE = "path string, member string, reason string"
#: Archives of small micro-batches that are loaded together from a stored table.
ARCHIVES_PER_LOAD = 1_000


@dataclass
class ArchiveStreamLayout:
    root: str

    @property
    def facts(self) -> str:
        return f"{self.root}/statement_facts"

    @property
    def ledger(self) -> str:
        return f"{self.root}/_archives_loaded"

    @property
    def unusable(self) -> str:
        return f"{self.root}/_unusable_archives"

    @property
    def progress(self) -> str:
        return f"{self.root}/_progress"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def process_archive_batch(batch: DataFrame, epoch: int, ticker: DataFrame, layout: ArchiveStreamLayout) -> None:
    """Load the archives of one micro-batch and record its progress (idempotent for a given epoch).

    A column ``micro_batch`` tells several micro-batches apart that are loaded together; ``epoch`` is then the number of the load.
    """
    spark = batch.sparkSession
    if "micro_batch" not in batch.columns:
        batch = batch.withColumn("micro_batch", F.lit(epoch))
    done = read_if_written(spark, layout.ledger, "path string, micro_batch int, load int").filter(F.col("load") < epoch)
    # Of several deliveries under one path, the first counts.
    delivery = Window.partitionBy("path").orderBy("micro_batch", "modification_time", "length", F.xxhash64("content"))
    fresh = (batch.join(done.select("path").distinct(), "path", "left_anti")
             .withColumn("_delivery", F.row_number().over(delivery)).filter("_delivery = 1").drop("_delivery"))

    def stored(rows: DataFrame, path: str) -> DataFrame:
        rows.write.mode("overwrite").parquet(f"{path}/load={epoch}")
        return spark.read.schema(rows.schema).parquet(f"{path}/load={epoch}")

    # Stored first, so that the archives are checked once for the report, the facts and the figures.
    problems = stored(usable_archives(fresh, FACT_MEMBERS)[1], layout.unusable)
    taken = stored(fresh.select("path", "micro_batch"), layout.ledger)
    rejected = problems.select("path").distinct()
    facts = facts_of_usable(fresh.join(rejected, "path", "left_anti"), ticker).join(taken.withColumnRenamed("path", "archive"), "archive")
    write_partitioned(facts.withColumn("load", F.lit(epoch)), layout.facts, ["stmt", "batch", "load"],
                      mode="overwrite", dynamic_overwrite=True)
    written = read_if_written(spark, layout.facts, "micro_batch int, stmt string, batch string, load int").filter(F.col("load") == epoch)
    count = lambda rows, name: rows.groupBy("micro_batch").agg(F.count("*").alias(name))
    figures = (batch.select("micro_batch").distinct().join(count(taken, "archives"), "micro_batch", "left")
               .join(count(taken.join(rejected, "path", "left_semi"), "rejected"), "micro_batch", "left")
               .join(count(written, "facts"), "micro_batch", "left"))
    stored(figures.na.fill(0).coalesce(1), layout.progress)


def start_archive_stream(archive_stream: DataFrame, ticker: DataFrame, layout: ArchiveStreamLayout,
                         available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    writer = (archive_stream.writeStream
              .foreachBatch(lambda df, epoch: process_archive_batch(df, epoch, ticker, layout))
              .option("checkpointLocation", layout.checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def landed_archives_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                           max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    reader = spark.readStream.schema(ARCHIVE_ROW).option("pathGlobFilter", file_glob).option("maxFileAge", NO_AGE_LIMIT)
    return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(folder)


def load_archive_table(spark: SparkSession, table: str, ticker: DataFrame, layout: ArchiveStreamLayout,
                       archives_per_batch: int = FILES_PER_TRIGGER, batches: int | None = None) -> None:
    """Stream the archives of a stored table by ``modification_time`` and ``path``, ``archives_per_batch`` in each micro-batch, until
    all that are there have been taken or so many ``batches`` have been loaded. The next run goes on from there."""
    load_in_order(spark, table, ARCHIVE_ROW, ("modification_time", "path"), archives_per_batch, layout.root,
                  lambda archives, epoch: process_archive_batch(archives, epoch, ticker, layout), batches,
                  together=max(1, ARCHIVES_PER_LOAD // archives_per_batch))


def stream_progress(spark: SparkSession, layout: ArchiveStreamLayout) -> DataFrame:
    """Archives taken, archives rejected and facts written by each micro-batch."""
    progress = read_if_written(spark, layout.progress, "micro_batch long, archives long, rejected long, facts long, load int")
    return progress.select("micro_batch", "archives", "rejected", "facts")


def read_stream_facts(spark: SparkSession, layout: ArchiveStreamLayout) -> DataFrame:
    schema = StructType([*STATEMENT_FACT.fields, StructField("load", IntegerType(), True)])
    return read_if_written(spark, layout.facts, schema).select(*STATEMENT_FACT_COLUMNS)


def streaming_statement_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the archive stream over the stored archives until caught up; return the facts."""
    layout = ArchiveStreamLayout(new_run_dir(spark, "streaming_statement_facts"))
    load_archive_table(spark, table_path(tables_dir, "archives"), read_table(spark, tables_dir, "ticker"), layout)
    return read_stream_facts(spark, layout)


def archive_stream_progress(spark: SparkSession, tables_dir: str, archives_per_batch: int = 3) -> DataFrame:
    """Stream the uploaded archives into fresh statement tables and report what each micro-batch took, rejected and wrote."""
    layout = ArchiveStreamLayout(new_run_dir(spark, "archive_stream_progress"))
    load_archive_table(spark, table_path(tables_dir, "archive_feed"), read_table(spark, tables_dir, "ticker"), layout, archives_per_batch)
    return stream_progress(spark, layout)
