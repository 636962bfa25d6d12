"""Streams over stored tables in an order of their own, whatever files the tables consist of.

A table's rows belong to units, such as archives or file deliveries, which are taken in the order of the columns that
identify them. The stream carries positions in that order; each micro-batch then reads the table's files that hold its
units.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import cloudpickle
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.ranking import global_row_number
from ledgerline.streaming import positions
from ledgerline.streaming.positions import PositionSource
from ledgerline.tables import read_if_written

cloudpickle.register_pickle_by_value(positions)


def _place_in_order(rows: DataFrame, unit: Sequence[str], folder: str) -> int:
    """Give every unit a position and return their number. Units that came since the last run follow the ones that had a
    position then, whatever their order."""
    spark, listed = rows.sparkSession, rows.select(*unit)
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in listed.schema)
    known = read_if_written(spark, folder, f"{types}, position long, files array<string>")
    count = known.count()
    fresh = (rows.select(*unit, F.col("_metadata.file_path").alias("file")).join(known.select(*unit), list(unit), "left_anti")
             .groupBy(*unit).agg(F.collect_set("file").alias("files")))
    placed = global_row_number(fresh, [F.col(c) for c in unit], "n")
    (placed.select(*unit, (F.col("n").cast("long") + (count - 1)).alias("position"), "files")
     .write.mode("overwrite").parquet(f"{folder}/after={count}"))
    return spark.read.parquet(folder).count()


def load_in_order(spark: SparkSession, table: str, schema: str, unit: Sequence[str], units_per_batch: int, root: str,
                  load: Callable[[DataFrame, int], None], batches: int | None = None, together: int | None = None) -> None:
    """Stream the rows of a stored table to ``load(rows, micro_batch)``, ``units_per_batch`` units at a time.

    ``unit`` names the columns that identify a unit and give the order; they must not be NULL. Runs until all units that
    are there have been taken, or until ``batches`` micro-batches have been loaded in this run. The next run with the same ``root``
    goes on behind the last micro-batch that was finished; one that was interrupted is loaded again under its old number.

    Each call of ``load`` starts Spark jobs and reads whole files, which takes long for many small micro-batches. With ``together``,
    a call gets up to so many of them at once (one, if ``batches`` limits them), told apart by the column ``micro_batch``; the
    number passed is then that of the call.
    """
    rows = lambda *files: spark.read.schema(schema).parquet(*files)
    order, done = f"{root}/_order", []

    def take(steps: DataFrame, epoch: int) -> None:
        if batches is not None and len(done) >= batches:
            raise InterruptedError("enough micro-batches")
        taken = sorted(steps.collect())
        if taken:
            (number, first, _), (_, _, after) = taken[0], taken[-1]
            units = spark.read.parquet(order).filter(F.col("position").between(first, after - 1))
            files = [r["file"] for r in units.select(F.explode("files").alias("file")).distinct().collect()]
            if together is None:
                load(rows(*files).join(F.broadcast(units.select(*unit)), list(unit), "left_semi"), epoch)
            else:
                width = taken[0][2] - first
                numbered = units.select(*unit, (F.floor((F.col("position") - first) / width) + number).cast("int").alias("micro_batch"))
                load(rows(*files).join(F.broadcast(numbered), list(unit)), epoch)
        done.append(epoch)

    end = _place_in_order(rows(table), unit, order)
    spark.dataSource.register(PositionSource)
    steps = spark.readStream.format(PositionSource.name()).option("end", end).option("step", units_per_batch).option(
        "together", 1 if together is None or batches is not None else together).load()
    query = steps.writeStream.foreachBatch(take).option("checkpointLocation", f"{root}/_checkpoint").start()
    try:
        query.processAllAvailable()
    except StreamingQueryException:
        if batches is None or len(done) < batches:
            raise
    finally:
        query.stop()
