"""Balance-sheet, income-statement and cash-flow fact tables.

Numbers are joined to their presentation lines on ``(adsh, tag)``, to their
filing on ``adsh`` and to tickers on the normalised company number. All joins
are left joins that multiply on repeated keys, exactly like the source feed:
nothing is deduplicated here (``latest_statement_facts`` deduplicates numbers
first). Facts whose tag has no line on one of the three statements vanish, so
the presentation join is planned as an inner join with the statement filter
pushed below it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import filing_date, finite_number, normalize_cik, whole_number
from ledgerline.operators.dedup import deduplicate
from ledgerline.plans.sql_text import (
    filing_date_sql, finite_number_sql, normalize_cik_sql, whole_number_sql,
)
from ledgerline.schemas import STATEMENT_FACT, STATEMENT_FACT_COLUMNS
from ledgerline.session import new_run_dir
from ledgerline.sources.sinks import write_csv, write_partitioned
from ledgerline.tables import read_if_written, read_table

STATEMENTS = ("BS", "IS", "CF")
STATEMENT_TABLE_NAMES = {"BS": "balance_sheet", "IS": "income_statement", "CF": "cash_flow"}
NUMBER_KEY = ["adsh", "tag", "version", "coreg", "ddate", "qtrs", "uom"]


def statement_facts(sub: DataFrame, num: DataFrame, pre: DataFrame, ticker: DataFrame,
                    statements: tuple[str, ...] = STATEMENTS, scope: tuple[str, ...] = ()) -> DataFrame:
    """Statement fact rows (schema ``STATEMENT_FACT``) from the four raw tables.

    ``scope`` names extra columns present in ``sub``, ``num`` and ``pre`` that
    must also match (e.g. the archive a row came from), so filings of one
    delivery never join another delivery's numbers; they are kept after the
    declared columns.
    """
    sc = list(scope)
    numbers = (num.select(*sc, "adsh", "tag", finite_number(F.col("value")).alias("value"),
                          F.col("uom").alias("unit"), "batch")
               .filter(F.col("value").isNotNull()))
    lines = (pre.select(*sc, "adsh", "tag", F.upper(F.col("stmt")).alias("stmt"))
             .filter(F.col("stmt").isin(list(statements))))
    filings = sub.select(
        *[F.col(c).alias(f"_f_{c}") for c in sc],
        F.col("adsh").alias("_f_adsh"), normalize_cik(F.col("cik")).alias("cik"), "name",
        filing_date(F.col("period")).alias("filing_date"),
        whole_number(F.col("fy")).alias("fiscal_year"), F.col("fp").alias("fiscal_period"))
    tickers = ticker.select("ticker", normalize_cik(F.col("cik")).alias("_t_cik"))
    filing_key = F.col("adsh") == F.col("_f_adsh")
    for c in sc:
        filing_key = filing_key & (F.col(c) == F.col(f"_f_{c}"))
    facts = (numbers.join(lines, [*sc, "adsh", "tag"], "inner")
             .join(filings, filing_key, "left")
             .join(tickers, F.col("cik") == F.col("_t_cik"), "left"))
    return facts.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in STATEMENT_FACT.fields], *sc)


def latest_numbers(num: DataFrame) -> DataFrame:
    """One row per number key, preferring the latest delivered quarter.

    Ties go to the smaller value text, then footnote text, NULLs last.
    """
    return deduplicate(num, NUMBER_KEY, [F.col("batch").desc_nulls_last(),
                                         F.col("value").asc_nulls_last(),
                                         F.col("footnote").asc_nulls_last()])


def write_statement_tables(facts: DataFrame, out_dir: str, csv_dir: str | None = None) -> str:
    """Store facts as one Parquet table per statement, partitioned by ``batch``.

    One pass writes ``out_dir/stmt=BS|IS|CF/batch=…``, so the joins run once for
    all three tables. The CSV copies (with a header line) are written from the
    stored Parquet, not by recomputing the joins. A statement without facts gets an empty table.
    """
    write_partitioned(facts, out_dir, ["stmt", "batch"], mode="overwrite")
    filled = {r["stmt"] for r in read_if_written(facts.sparkSession, out_dir, STATEMENT_FACT).select("stmt").distinct().collect()}
    for stmt in set(STATEMENTS) - filled:
        (facts.drop("stmt", "batch").limit(0).write.mode("overwrite")
         .parquet(f"{out_dir}/stmt={stmt}/batch=__HIVE_DEFAULT_PARTITION__"))
    if csv_dir:
        stored = read_statement_tables(facts.sparkSession, out_dir)
        write_csv(stored.select(*[c for c in STATEMENT_FACT_COLUMNS]), csv_dir, partition_by=["stmt"])
    return out_dir


def read_statement_tables(spark: SparkSession, out_dir: str, stmt: str | None = None) -> DataFrame:
    """Stored statement facts with the declared schema (all or one statement)."""
    df = spark.read.schema(STATEMENT_FACT).parquet(out_dir)
    if stmt:
        df = df.filter(F.col("stmt") == stmt)
    return df.select(*STATEMENT_FACT_COLUMNS)


def _facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    sub, num, pre, ticker = (read_table(spark, tables_dir, t) for t in ("sub", "num", "pre", "ticker"))
    return statement_facts(sub, num, pre, ticker)


def build_statement_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build, store (Parquet per statement and CSV) and return the statement facts."""
    run = new_run_dir(spark, "statement_facts")
    write_statement_tables(_facts(spark, tables_dir), f"{run}/tables", f"{run}/csv")
    return read_statement_tables(spark, f"{run}/tables")


def build_latest_statement_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statement facts over de-duplicated numbers (latest delivery of each number)."""
    sub, num, pre, ticker = (read_table(spark, tables_dir, t) for t in ("sub", "num", "pre", "ticker"))
    run = new_run_dir(spark, "latest_statement_facts")
    write_statement_tables(statement_facts(sub, latest_numbers(num), pre, ticker), f"{run}/tables")
    return read_statement_tables(spark, f"{run}/tables")


def staged_balance_sheet(facts: DataFrame) -> DataFrame:
    """Typed, renamed staging view of the balance-sheet facts."""
    return facts.filter(F.col("stmt") == "BS").select(
        "ticker", "cik", "filing_date", "fiscal_year", "fiscal_period",
        F.col("tag").alias("financial_tag"), "value", F.col("unit").alias("unit_of_measure"))


def stg_balance_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging view of the balance sheet, registered as ``stg_balance_sheet``."""
    view = staged_balance_sheet(_facts(spark, tables_dir))
    view.createOrReplaceTempView("stg_balance_sheet")
    return view


# Measures of the wide statements: output column -> reported element.
BALANCE_SHEET_MEASURES = {"total_assets": "Assets", "total_liabilities": "Liabilities",
                          "equity": "StockholdersEquity"}
INCOME_STATEMENT_MEASURES = {"revenue": "Revenues", "operating_expenses": "OperatingExpenses",
                             "net_income": "NetIncomeLoss"}
CASH_FLOW_MEASURES = {"operating_cash": "NetCashProvidedByUsedInOperatingActivities",
                      "investing_cash": "NetCashProvidedByUsedInInvestingActivities",
                      "financing_cash": "NetCashProvidedByUsedInFinancingActivities"}


def wide_statement(facts: DataFrame, stmt: str, key: Column, key_name: str,
                   measures: dict[str, str], unit: str = "USD", aggregate: str = "max") -> DataFrame:
    """One row per ``(cik, key)`` with one aggregate of each measure's tag.

    The default ``max`` is unaffected by rows repeated by the joins (``min``
    is too; ``sum`` and ``avg`` are not). Amounts are rounded half away from
    zero to cents as ``decimal(18,2)``. The aggregation combines partially on
    the map side, so a company with many facts is no hot spot.
    """
    fns = {"max": F.max, "min": F.min, "sum": F.sum, "avg": F.avg}
    if aggregate not in fns:
        raise ValueError(f"aggregate must be one of {sorted(fns)}")
    tags = list(measures.values())
    rows = facts.filter((F.col("stmt") == stmt) & (F.col("unit") == unit) & F.col("cik").isNotNull()
                        & F.col("tag").isin(tags))
    aggs = [fns[aggregate](F.when(F.col("tag") == t, F.col("value"))).alias(m) for m, t in measures.items()]
    wide = rows.groupBy(F.col("cik"), key.alias(key_name)).agg(*aggs)
    return wide.select("cik", key_name, *[F.round(F.col(m), 2).try_cast("decimal(18,2)").alias(m)
                                          for m in measures])


def wide_balance_sheet_of(facts: DataFrame) -> DataFrame:
    return wide_statement(facts, "BS", F.col("filing_date"), "filing_date", BALANCE_SHEET_MEASURES)


def wide_balance_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assets, liabilities and equity per company and balance-sheet date."""
    return wide_balance_sheet_of(_facts(spark, tables_dir))


def wide_income_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, operating expenses and net income per company and fiscal year."""
    return wide_statement(_facts(spark, tables_dir), "IS", F.col("fiscal_year"), "fiscal_year",
                          INCOME_STATEMENT_MEASURES)


def wide_cash_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operating, investing and financing cash per company and period end."""
    return wide_statement(_facts(spark, tables_dir), "CF", F.col("filing_date"), "period_end",
                          CASH_FLOW_MEASURES)


def _statement_facts_sql(numbers_source: str) -> str:
    return f"""
WITH numbers AS (SELECT adsh, tag, {finite_number_sql('value')} AS value, uom AS unit, batch
                 FROM {numbers_source}),
lines AS (SELECT adsh, tag, upper(stmt) AS stmt FROM pre WHERE upper(stmt) IN ('BS', 'IS', 'CF')),
filings AS (SELECT adsh, {normalize_cik_sql('cik')} AS cik, name, {filing_date_sql('period')} AS filing_date,
                   {whole_number_sql('fy')} AS fiscal_year, fp AS fiscal_period FROM sub),
tickers AS (SELECT ticker, {normalize_cik_sql('cik')} AS tcik FROM ticker)
SELECT l.stmt, t.ticker, f.cik, f.name, f.filing_date, f.fiscal_year, f.fiscal_period,
       n.tag, n.value, n.unit, n.batch
FROM numbers n JOIN lines l ON n.adsh = l.adsh AND n.tag = l.tag
LEFT JOIN filings f ON n.adsh = f.adsh
LEFT JOIN tickers t ON f.cik = t.tcik
WHERE n.value IS NOT NULL
"""


STATEMENT_FACTS_SQL = _statement_facts_sql("num")

LATEST_NUMBERS_SQL = """
SELECT adsh, tag, version, coreg, ddate, qtrs, uom, value, footnote, batch FROM (
  SELECT *, row_number() OVER (PARTITION BY adsh, tag, version, coreg, ddate, qtrs, uom
                               ORDER BY batch DESC NULLS LAST, value ASC NULLS LAST,
                                        footnote ASC NULLS LAST) AS rn
  FROM num) WHERE rn = 1
"""

LATEST_STATEMENT_FACTS_SQL = _statement_facts_sql(f"({LATEST_NUMBERS_SQL})")

STAGED_BALANCE_SHEET_SQL = f"""
SELECT ticker, cik, filing_date, fiscal_year, fiscal_period, tag AS financial_tag, value,
       unit AS unit_of_measure
FROM ({STATEMENT_FACTS_SQL}) WHERE stmt = 'BS'
"""


def _wide_sql(stmt: str, key: str, key_name: str, measures: dict[str, str]) -> str:
    cols = ", ".join(
        f"CAST(round(CAST(CAST(max(CASE WHEN tag = '{t}' THEN value END) AS VARCHAR) AS DECIMAL(38,10)), 2)"
        f" AS DECIMAL(18,2)) AS {m}" for m, t in measures.items())
    tags = ", ".join(f"'{t}'" for t in measures.values())
    return (f"SELECT cik, {key} AS {key_name}, {cols} FROM ({STATEMENT_FACTS_SQL}) "
            f"WHERE stmt = '{stmt}' AND unit = 'USD' AND cik IS NOT NULL AND tag IN ({tags}) "
            f"GROUP BY cik, {key}")


WIDE_BALANCE_SHEET_SQL = _wide_sql("BS", "filing_date", "filing_date", BALANCE_SHEET_MEASURES)
WIDE_INCOME_STATEMENT_SQL = _wide_sql("IS", "fiscal_year", "fiscal_year", INCOME_STATEMENT_MEASURES)
WIDE_CASH_FLOW_SQL = _wide_sql("CF", "filing_date", "period_end", CASH_FLOW_MEASURES)
