"""Dashboard queries: facts of a chosen quarter for companies matching a search text.

A quarter is written ``YYYYQn``; it becomes a half-open date range so the
filter is a plain range predicate. The search text matches names
case-insensitively as a substring, with ``%`` and ``_`` as wildcards, and is
passed as a value, never spliced into SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions import (
    finite_number, in_quarter, name_matches, normalize_cik, period_text_may_fall_in, quarter_label, yyyymmdd_date,
)
from ledgerline.operators.text_index import search_text_index, write_text_index
from ledgerline.plans.documents import DOCUMENT_FACTS_SQL, document_fact_rows
from ledgerline.plans.sql_text import finite_number_sql, normalize_cik_sql, quarter_label_sql, yyyymmdd_sql
from ledgerline.plans.statements import STATEMENT_FACTS_SQL, STATEMENTS, statement_facts
from ledgerline.session import new_run_dir
from ledgerline.tables import read_table

DEFAULT_QUARTER = "2021Q3"
DEFAULT_SEARCH = "ar"


def explore_raw_rows(sub: DataFrame, num: DataFrame, quarter: str, search: str | None) -> DataFrame:
    period = yyyymmdd_date(F.col("period"))
    candidates = sub.filter(period_text_may_fall_in(F.col("period"), quarter))
    filings = (candidates.select("adsh", "cik", "name", "form", period.alias("period"))
               .filter(in_quarter(F.col("period"), quarter) & name_matches(F.col("name"), search)))
    numbers = num.select("adsh", "tag", finite_number(F.col("value")).alias("value"), "uom")
    return filings.join(numbers, "adsh", "inner").select("cik", "name", "form", "period", "tag", "value", "uom")


def explore_raw(spark: SparkSession, tables_dir: str, quarter: str = DEFAULT_QUARTER,
                search: str | None = DEFAULT_SEARCH) -> DataFrame:
    """Raw facts of filings whose period falls in ``quarter``, for matching names."""
    sub, num = read_table(spark, tables_dir, "sub"), read_table(spark, tables_dir, "num")
    return explore_raw_rows(sub, num, quarter, search)


def explore_facts_rows(facts: DataFrame, statement: str, quarter: str, search: str | None) -> DataFrame:
    rows = facts.filter((F.col("stmt") == statement) & in_quarter(F.col("filing_date"), quarter)
                        & name_matches(F.col("name"), search))
    return rows.select(F.col("name").alias("company_name"), "cik", "filing_date",
                       F.col("tag").alias("metric_name"), "value",
                       quarter_label(F.col("filing_date")).alias("period"))


def quarter_statement_facts(sub: DataFrame, num: DataFrame, pre: DataFrame, ticker: DataFrame,
                            quarter: str, statements: tuple[str, ...] = STATEMENTS) -> DataFrame:
    """Statement facts restricted early to filings whose period may fall in ``quarter``.

    The text range on ``period`` reaches the Parquet scan; numbers and lines
    are then cut down to those filings with semi joins (the filing side is
    small, so these broadcast) before the large ``(adsh, tag)`` join. Facts of
    other filings could only carry a date outside the quarter, so once the
    exact date filter runs the result equals filtering the full fact table.
    """
    filings = sub.filter(period_text_may_fall_in(F.col("period"), quarter))
    keys = filings.select("adsh").filter(F.col("adsh").isNotNull())
    return statement_facts(filings, num.join(keys, "adsh", "left_semi"),
                           pre.join(keys, "adsh", "left_semi"), ticker, statements)


def explore_facts(spark: SparkSession, tables_dir: str, statement: str = "BS",
                  quarter: str = DEFAULT_QUARTER, search: str | None = DEFAULT_SEARCH) -> DataFrame:
    """One statement's facts in ``quarter`` for matching company names."""
    sub, num, pre, ticker = (read_table(spark, tables_dir, t) for t in ("sub", "num", "pre", "ticker"))
    facts = quarter_statement_facts(sub, num, pre, ticker, quarter, (statement,))
    return explore_facts_rows(facts, statement, quarter, search)


def explore_json_rows(facts: DataFrame, quarter: str, search: str | None) -> DataFrame:
    rows = facts.filter(in_quarter(F.col("filing_date"), quarter) & name_matches(F.col("company_name"), search))
    return rows.select("company_name", "cik", "filing_date",
                       F.struct("tag", "value", "unit").alias("financial_data"),
                       quarter_label(F.col("filing_date")).alias("period"))


def quarter_document_fact_rows(sub: DataFrame, num: DataFrame, quarter: str) -> DataFrame:
    """Document fact rows of the companies that filed in ``quarter``.

    A company's name comes from its earliest filing, so every filing of those
    companies is kept; only companies with no filing text in the quarter (a
    pushable range on ``filed``) are dropped, and numbers are restricted to
    the kept filings with a semi join before the cleaning and pairing.
    """
    active = (sub.filter(period_text_may_fall_in(F.col("filed"), quarter))
              .select("cik").filter(F.col("cik").isNotNull()).distinct())
    filings = sub.join(active, "cik", "left_semi")
    keys = filings.select("adsh").filter(F.col("adsh").isNotNull())
    return document_fact_rows(filings, num.join(keys, "adsh", "left_semi"))


def explore_json(spark: SparkSession, tables_dir: str, quarter: str = DEFAULT_QUARTER,
                 search: str | None = DEFAULT_SEARCH) -> DataFrame:
    """Document facts filed in ``quarter`` for matching company names."""
    sub, num = read_table(spark, tables_dir, "sub"), read_table(spark, tables_dir, "num")
    return explore_json_rows(quarter_document_fact_rows(sub, num, quarter), quarter, search)


def top_company_totals(rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` names with the largest summed value; ties by name; ranks 1..k.

    The sum aggregates partially before the shuffle; only the distinct names
    reach the top-k, which Spark runs as a bounded ``TakeOrderedAndProject``.
    """
    totals = (rows.filter(F.col("company_name").isNotNull())
              .groupBy("company_name")
              .agg(F.coalesce(F.sum("value"), F.lit(0.0)).alias("total")))
    top = totals.orderBy(F.col("total").desc(), F.col("company_name").asc()).limit(k)
    w = Window.orderBy(F.col("total").desc(), F.col("company_name").asc())
    return top.select(F.row_number().over(w).alias("rank"), "company_name", "total")


def top_companies(spark: SparkSession, tables_dir: str, quarter: str = DEFAULT_QUARTER, k: int = 10) -> DataFrame:
    """Ten company names with the largest summed balance-sheet values in ``quarter``."""
    return top_company_totals(explore_facts(spark, tables_dir, "BS", quarter, ""), k)


def company_search(spark: SparkSession, tables_dir: str, search: str | None = "ing") -> DataFrame:
    """Companies that have filed under a name matching the search text, found through a stored index of the names."""
    filings = read_table(spark, tables_dir, "sub").select(normalize_cik(F.col("cik")).alias("cik"), "name")
    index = new_run_dir(spark, "company_names")
    write_text_index(filings, "name", index)
    found = search_text_index(spark, index, search)
    return filings.join(found, filings["name"].eqNullSafe(found["text"]), "left_semi").distinct()


COMPANY_SEARCH_SQL = f"SELECT DISTINCT {normalize_cik_sql('cik')} AS cik, name FROM sub WHERE name ILIKE '%ing%'"


def company_count(spark: SparkSession, tables_dir: str, quarter: str = DEFAULT_QUARTER) -> DataFrame:
    """Distinct companies among the balance-sheet facts of ``quarter``."""
    rows = explore_facts(spark, tables_dir, "BS", quarter, "")
    return rows.agg(F.count_distinct("cik").alias("companies"))


_Q3 = "BETWEEN DATE '2021-07-01' AND DATE '2021-09-30'"

EXPLORE_RAW_SQL = f"""
SELECT s.cik, s.name, s.form, {yyyymmdd_sql('s.period')} AS period, n.tag,
       {finite_number_sql('n.value')} AS value, n.uom
FROM sub s JOIN num n ON s.adsh = n.adsh
WHERE {yyyymmdd_sql('s.period')} {_Q3} AND s.name ILIKE '%ar%'
"""

EXPLORE_FACTS_SQL = f"""
SELECT name AS company_name, cik, filing_date, tag AS metric_name, value,
       {quarter_label_sql('filing_date')} AS period
FROM ({STATEMENT_FACTS_SQL}) WHERE stmt = 'BS' AND filing_date {_Q3} AND name ILIKE '%ar%'
"""

_BS_Q3_ALL = f"SELECT * FROM ({STATEMENT_FACTS_SQL}) WHERE stmt = 'BS' AND filing_date {_Q3}"

TOP_COMPANIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total DESC, company_name ASC) AS INTEGER) AS rank, company_name, total
FROM (SELECT name AS company_name, coalesce(sum(value), 0) AS total FROM ({_BS_Q3_ALL})
      WHERE name IS NOT NULL GROUP BY name ORDER BY total DESC, company_name ASC LIMIT 10)
"""

COMPANY_COUNT_SQL = f"SELECT count(DISTINCT cik) AS companies FROM ({_BS_Q3_ALL})"

EXPLORE_JSON_FLAT_SQL = f"""
SELECT company_name, cik, filing_date, tag, value, unit, {quarter_label_sql('filing_date')} AS period
FROM ({DOCUMENT_FACTS_SQL}) WHERE filing_date {_Q3} AND company_name ILIKE '%ar%'
"""
