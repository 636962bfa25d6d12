"""Filings over time: quarters that a company missed, and filings per calendar month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import normalize_cik, yyyymmdd_date
from ledgerline.operators.reshape import date_spine
from ledgerline.plans.sql_text import normalize_cik_sql, yyyymmdd_sql
from ledgerline.tables import read_table


def coverage_gaps(sub: DataFrame) -> DataFrame:
    """``(cik, quarter_start)`` for quarters between a company's first and last
    filing in which it filed nothing.

    Filings are reduced to distinct (company, quarter) pairs first; each
    company's span is at most a few dozen quarters, so expanding it is cheap,
    and the gaps are an anti join on the pair.
    """
    filed = sub.select(normalize_cik(F.col("cik")).alias("cik"),
                       F.date_trunc("quarter", yyyymmdd_date(F.col("filed"))).cast("date").alias("quarter_start"))
    quarters = filed.filter(F.col("quarter_start").isNotNull()).distinct()
    spans = quarters.groupBy("cik").agg(F.min("quarter_start").alias("first"), F.max("quarter_start").alias("last"))
    every = spans.select("cik", F.explode(F.sequence("first", "last", F.expr("INTERVAL 3 MONTHS"))).alias("quarter_start"))
    return every.join(quarters, ["cik", "quarter_start"], "left_anti")


def filing_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar quarters in which a company filed nothing, between its first and last filing."""
    return coverage_gaps(read_table(spark, tables_dir, "sub"))


def filings_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every month from the first to the last filing with its number of filings, also months without any."""
    sub = read_table(spark, tables_dir, "sub").select("adsh", yyyymmdd_date(F.col("filed")).alias("filed")).filter("filed is not null")
    counts = sub.groupBy(F.trunc("filed", "month").alias("date_month")).agg(F.count_distinct("adsh").alias("filings"))
    first, after = sub.agg(F.trunc(F.min("filed"), "month"), F.add_months(F.trunc(F.max("filed"), "month"), 1)).first()
    if first is None:
        return counts
    months = date_spine(spark, "month", first, after).select(F.col("date_month").cast("date").alias("date_month"))
    return months.join(counts, "date_month", "left").select("date_month", F.coalesce("filings", F.lit(0)).alias("filings"))


FILINGS_PER_MONTH_SQL = f"""
WITH f AS (SELECT DISTINCT adsh, date_trunc('month', {yyyymmdd_sql('filed')}) AS m FROM sub WHERE {yyyymmdd_sql('filed')} IS NOT NULL),
months AS (SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS m FROM f)
SELECT CAST(months.m AS DATE), count(DISTINCT f.adsh) FROM months LEFT JOIN f ON f.m = months.m GROUP BY months.m
"""

FILING_COVERAGE_GAPS_SQL = f"""
WITH q AS (SELECT DISTINCT {normalize_cik_sql('cik')} AS cik,
                  CAST(date_trunc('quarter', {yyyymmdd_sql('filed')}) AS DATE) AS quarter_start
           FROM sub WHERE {yyyymmdd_sql('filed')} IS NOT NULL),
spans AS (SELECT cik, min(quarter_start) AS f, max(quarter_start) AS l FROM q GROUP BY cik),
every AS (SELECT cik, CAST(unnest(generate_series(f, l, INTERVAL 3 MONTH)) AS DATE) AS quarter_start FROM spans)
SELECT e.cik, e.quarter_start FROM every e
WHERE NOT EXISTS (SELECT 1 FROM q WHERE q.cik = e.cik AND q.quarter_start = e.quarter_start)
"""
