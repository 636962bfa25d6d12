"""Wide statement tables kept up to date quarter by quarter.

A measure of a wide table is the largest reported amount, so it can be put together from one partial result per delivery
quarter. A new or corrected quarter replaces its own partial results, and no other quarter's numbers are read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.plans.statements import (
    BALANCE_SHEET_MEASURES, CASH_FLOW_MEASURES, INCOME_STATEMENT_MEASURES, STATEMENT_FACTS_SQL, statement_facts,
)
from ledgerline.session import new_run_dir
from ledgerline.sources.sinks import write_partitioned
from ledgerline.streaming.incremental import load_quarter
from ledgerline.tables import read_if_written, read_tables

#: Table name -> statement, name and type of the column beside ``cik``, and measures with their elements.
WIDE_TABLES = {
    "wide_balance_sheet": ("BS", "filing_date", "date", BALANCE_SHEET_MEASURES),
    "wide_income_statement": ("IS", "fiscal_year", "int", INCOME_STATEMENT_MEASURES),
    "wide_cash_flow": ("CF", "period_end", "date", CASH_FLOW_MEASURES),
}
CELL = ["table_name", "cik", "period", "measure"]
PARTIAL = "table_name string, cik string, period string, measure string, value double, batch string"


def partial_measures(facts: DataFrame) -> DataFrame:
    """The largest amount of each measure of each wide row, per delivery quarter (``PARTIAL``)."""
    table, measure = F.lit(None).cast("string"), F.lit(None).cast("string")
    for name, (stmt, _, _, measures) in WIDE_TABLES.items():
        table = F.when(F.col("stmt") == stmt, name).otherwise(table)
        for column, tag in measures.items():
            measure = F.when((F.col("stmt") == stmt) & (F.col("tag") == tag), column).otherwise(measure)
    period = F.when(F.col("stmt") == "IS", F.col("fiscal_year").cast("string")).otherwise(F.col("filing_date").cast("string"))
    tags = [t for *_, measures in WIDE_TABLES.values() for t in measures.values()]
    return (facts.filter((F.col("unit") == "USD") & F.col("cik").isNotNull() & F.col("tag").isin(tags))
            .select(table.alias("table_name"), "cik", period.alias("period"), measure.alias("measure"), "value", "batch")
            .filter("measure is not null").groupBy("batch", *CELL).agg(F.max("value").alias("value"))
            .select(*CELL, "value", "batch"))


def update_quarter(sub: DataFrame, num: DataFrame, pre: DataFrame, ticker: DataFrame, root: str, quarter: str) -> None:
    """Load the numbers of one delivery quarter, for the first time or again, and store the three wide tables anew from the partial
    results. Quarters may come in any order."""
    spark = num.sparkSession
    facts = statement_facts(sub, num.filter(F.col("batch") == quarter), pre, ticker)
    load_quarter(partial_measures(facts), f"{root}/partial", quarter)
    store_wide_tables(spark, root)


def _cents(amount: F.Column) -> F.Column:
    return F.round(amount, 2).try_cast("decimal(18,2)")


def store_wide_tables(spark: SparkSession, root: str) -> None:
    cells = read_if_written(spark, f"{root}/partial", PARTIAL)
    for name, (_, key, kind, measures) in WIDE_TABLES.items():
        wide = cells.filter(F.col("table_name") == name).groupBy("cik", F.col("period").cast(kind).alias(key)).agg(
            *(_cents(F.max(F.when(F.col("measure") == m, F.col("value")))).alias(m) for m in measures))
        wide.write.mode("overwrite").parquet(f"{root}/{name}")


def changes_by_quarter(cells: DataFrame) -> DataFrame:
    """Every value of the wide tables that a quarter added or changed, when quarters are loaded in ascending order."""
    before = Window.partitionBy(*CELL).orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy(*CELL).orderBy("batch").rowsBetween(Window.unboundedPreceding, 0)
    return (cells.select("batch", *CELL, _cents(F.max("value").over(before)).alias("old_value"), _cents(F.max("value").over(upto)).alias("new_value"))
            .filter(~F.col("old_value").eqNullSafe(F.col("new_value"))))


def mart_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all delivered quarters into fresh wide tables and report what each of them added or changed.

    The partial results of all quarters come from one pass over the facts; each is stored under its own quarter, as
    ``update_quarter`` does.
    """
    root = new_run_dir(spark, "mart_changes")
    facts = statement_facts(*read_tables(spark, tables_dir, "sub", "num", "pre", "ticker"))
    write_partitioned(partial_measures(facts), f"{root}/partial", ["batch"])
    store_wide_tables(spark, root)
    return changes_by_quarter(read_if_written(spark, f"{root}/partial", PARTIAL))


def _changes_sql() -> str:
    cents = lambda amount: f"CAST(round(CAST(CAST({amount} AS VARCHAR) AS DECIMAL(38,10)), 2) AS DECIMAL(18,2))"
    cells = " UNION ALL ".join(
        f"SELECT batch, '{name}' AS table_name, cik, CAST({'fiscal_year' if key == 'fiscal_year' else 'filing_date'} AS VARCHAR) AS period, "
        f"'{measure}' AS measure, value FROM facts WHERE stmt = '{stmt}' AND tag = '{tag}'"
        for name, (stmt, key, _, measures) in WIDE_TABLES.items() for measure, tag in measures.items())
    quarters = "SELECT b.batch, c.table_name, c.cik, c.period, c.measure, max(c.value) AS value FROM cells c JOIN (SELECT DISTINCT batch FROM facts) b ON c.batch <= b.batch GROUP BY ALL"
    return f"""
WITH facts AS (SELECT * FROM ({STATEMENT_FACTS_SQL}) WHERE unit = 'USD' AND cik IS NOT NULL),
cells AS ({cells}),
states AS (SELECT *, lag(value) OVER (PARTITION BY table_name, cik, period, measure ORDER BY batch) AS old FROM ({quarters}))
SELECT batch, table_name, cik, period, measure, {cents('old')}, {cents('value')} FROM states
WHERE {cents('old')} IS DISTINCT FROM {cents('value')}
"""


MART_CHANGES_SQL = _changes_sql()
