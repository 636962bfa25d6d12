"""Where the reported numbers went: losses on the way to the statement facts, and what the stored tables hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import finite_number, normalize_cik
from ledgerline.plans.sql_text import finite_number_sql, normalize_cik_sql
from ledgerline.plans.statements import (
    STATEMENT_FACTS_SQL, STATEMENT_TABLE_NAMES, STATEMENTS, read_statement_tables, statement_facts, write_statement_tables,
)
from ledgerline.session import new_run_dir
from ledgerline.tables import read_tables


def number_outcomes(sub: DataFrame, num: DataFrame, pre: DataFrame, ticker: DataFrame) -> DataFrame:
    """Per delivery quarter and outcome, how many numbers met it and how many statement facts they give.

    A number gives one fact for each of its statement lines, copies of its filing and tickers of the company. These are
    counted per key first, so the joins carry one row per filing and element instead of the facts themselves.
    """
    numbers = (num.groupBy("batch", "adsh", "tag", finite_number(F.col("value")).isNotNull().alias("usable"))
               .agg(F.count("*").alias("numbers")))
    lines = pre.groupBy("adsh", "tag").agg(F.count_if(F.upper("stmt").isin(*STATEMENTS)).alias("lines"))
    tickers = ticker.groupBy(normalize_cik(F.col("cik")).alias("cik")).agg(F.count("*").alias("tickers"))
    filings = (sub.select("adsh", normalize_cik(F.col("cik")).alias("cik")).join(tickers, "cik", "left")
               .groupBy("adsh").agg(F.sum(F.coalesce("tickers", F.lit(1))).alias("copies")))
    outcome = (F.when(~F.col("usable"), "unusable_value").when(F.col("copies").isNull(), "no_filing")
               .when(F.col("lines").isNull(), "no_line").when(F.col("lines") == 0, "other_statement").otherwise("loaded"))
    facts = F.when(F.col("usable"), F.col("numbers") * F.coalesce("lines", F.lit(0)) * F.coalesce("copies", F.lit(1)))
    return (numbers.join(lines, ["adsh", "tag"], "left").join(filings, "adsh", "left")
            .groupBy("batch", outcome.alias("outcome"))
            .agg(F.sum("numbers").alias("numbers"), F.coalesce(F.sum(facts), F.lit(0)).alias("facts")))


def fact_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reported number as loaded into the statement facts, or lost and why, per delivery quarter."""
    return number_outcomes(*read_tables(spark, tables_dir, "sub", "num", "pre", "ticker"))


def stored_table_figures(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows, companies and delivery quarters of each stored statement table, also of an empty one."""
    return reduce(DataFrame.unionAll, [
        read_statement_tables(spark, out_dir, stmt).agg(
            F.count("*").alias("rows"), F.count_distinct("cik").alias("companies"), F.count_distinct("batch").alias("batches"))
        .select(F.lit(name).alias("table_name"), "rows", "companies", "batches")
        for stmt, name in STATEMENT_TABLE_NAMES.items()])


def statement_facts_per_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the statement facts as three tables and report what each holds when read back."""
    facts = statement_facts(*read_tables(spark, tables_dir, "sub", "num", "pre", "ticker"))
    return stored_table_figures(spark, write_statement_tables(facts, new_run_dir(spark, "statement_facts_per_table")))


FACT_LOAD_AUDIT_SQL = f"""
WITH marked AS (
  SELECT batch, {finite_number_sql('value')} IS NOT NULL AS usable,
         (SELECT sum(greatest(1, (SELECT count(*) FROM ticker t WHERE {normalize_cik_sql('t.cik')} = {normalize_cik_sql('s.cik')})))
          FROM sub s WHERE s.adsh = num.adsh) AS copies,
         (SELECT count(*) FROM pre WHERE pre.adsh = num.adsh AND pre.tag = num.tag) AS every_line,
         (SELECT count(*) FROM pre WHERE pre.adsh = num.adsh AND pre.tag = num.tag AND upper(stmt) IN ('BS', 'IS', 'CF')) AS lines
  FROM num)
SELECT batch, CASE WHEN NOT usable THEN 'unusable_value' WHEN copies IS NULL THEN 'no_filing' WHEN every_line = 0 THEN 'no_line'
                   WHEN lines = 0 THEN 'other_statement' ELSE 'loaded' END AS outcome,
       count(*), CAST(sum(CASE WHEN usable THEN lines * coalesce(copies, 1) ELSE 0 END) AS BIGINT)
FROM marked GROUP BY ALL
"""

STATEMENT_FACTS_PER_TABLE_SQL = f"""
SELECT t.name, count(f.stmt), count(DISTINCT f.cik), count(DISTINCT f.batch)
FROM (VALUES ('BS', 'balance_sheet'), ('IS', 'income_statement'), ('CF', 'cash_flow')) t(stmt, name)
LEFT JOIN ({STATEMENT_FACTS_SQL}) f ON f.stmt = t.stmt GROUP BY t.name
"""
