"""Numbers held against others: companies against their industry, amounts against their usual scale, and numbers without
a presentation line against the filings that show their element."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions import normalize_cik, yyyymmdd_date
from ledgerline.operators.ranking import group_medians, values_with_ranks
from ledgerline.plans.company_figures import ANNUAL_FUNDAMENTALS_SQL, NUMBERS_SQL, fundamentals_by_year, usable_numbers, value_of_latest
from ledgerline.plans.sql_text import normalize_cik_sql, yyyymmdd_sql
from ledgerline.plans.statements import STATEMENTS
from ledgerline.tables import read_tables

RATIOS = {"net_margin": ("net_income", "revenue"), "return_on_equity": ("net_income", "equity"),
          "debt_ratio": ("total_liabilities", "total_assets")}


def company_industries(sub: DataFrame) -> DataFrame:
    """Each company's industry: the first two digits of the four-digit code in its latest filing that has one."""
    coded = sub.filter(F.col("sic").rlike(r"^[0-9]{1,4}\z")).select(
        normalize_cik(F.col("cik")).alias("cik"), yyyymmdd_date(F.col("filed")).alias("filed"), "adsh", "sic")
    latest = coded.groupBy("cik").agg(F.max(F.struct("filed", "adsh", "sic"))["sic"].alias("sic"))
    return latest.select("cik", F.substring(F.lpad("sic", 4, "0"), 1, 2).alias("industry"))


def ratios_by_year(fundamentals: DataFrame) -> DataFrame:
    """One row per company, fiscal year and ratio whose two sides are known and whose denominator isn't 0."""
    double = lambda name: F.col(name).cast("double")
    year_before = Window.partitionBy("cik").orderBy("fiscal_year").rangeBetween(-1, -1)
    growth = F.try_divide(double("revenue"), F.max(double("revenue")).over(year_before)) - 1
    ratios = {name: F.try_divide(double(part), double(whole)) for name, (part, whole) in RATIOS.items()} | {"revenue_growth": growth}
    wide = fundamentals.select("cik", "fiscal_year", *(column.alias(name) for name, column in ratios.items()))
    return wide.unpivot(["cik", "fiscal_year"], list(ratios), "ratio", "value").filter("value is not null")


def compared_with_industry(ratios: DataFrame, industries: DataFrame) -> DataFrame:
    """Ratios with the number of companies of the same industry and year, the rank among them (1: largest) and their median."""
    peer_group = ["industry", "fiscal_year", "ratio"]
    rows = ratios.join(industries, "cik", "left")
    ranked = values_with_ranks(rows, peer_group, "value")
    medians = group_medians(ranked, peer_group, "value")
    return (rows.join(ranked, [*peer_group, "value"], "left").join(medians.drop("size"), peer_group, "left")
            .select("cik", "fiscal_year", "ratio", "value", "industry", F.col("size").alias("peers"),
                    (F.col("above") + 1).alias("rank"), F.col("median").alias("industry_median")))


def peer_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Margin, return on equity, debt ratio and revenue growth of each company and year, compared with its industry."""
    sub, num = read_tables(spark, tables_dir, "sub", "num")
    return compared_with_industry(ratios_by_year(fundamentals_by_year(sub, num)), company_industries(sub))


def amounts_out_of_scale(sub: DataFrame, num: DataFrame, factor: int = 1000, least_reports: int = 3) -> DataFrame:
    """Reported amounts at least ``factor`` times larger or smaller than the median of the company's amounts for the same
    element, unit and duration. Signs don't matter, amounts of 0 don't count, and shorter series are left out."""
    series = ["cik", "tag", "uom", "qtrs"]
    filings = sub.select("adsh", normalize_cik(F.col("cik")).alias("cik")).distinct()
    reports = (usable_numbers(num.filter("coreg is null")).groupBy("adsh", "tag", "uom", "qtrs", "ddate")
               .agg(value_of_latest("batch").alias("value")).filter("value != 0")
               .join(filings, "adsh").withColumn("amount", F.abs("value")))
    usual = group_medians(values_with_ranks(reports, series, "amount"), series, "amount").filter(F.col("size") >= least_reports)
    far = (F.col("amount") >= F.col("median") * factor) | (F.col("amount") * factor <= F.col("median"))
    return reports.join(usual, series).filter(far).select(
        "cik", "adsh", "tag", "uom", "qtrs", "ddate", "value", F.col("median").alias("typical"),
        (F.col("amount") / F.col("median")).alias("factor"))


def scale_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amounts that are probably in the wrong scale, such as thousands given as units."""
    return amounts_out_of_scale(*read_tables(spark, tables_dir, "sub", "num"))


def usual_statements(pre: DataFrame) -> DataFrame:
    """For each element the statement that most filings show it on, with their number and their share of all that show it."""
    shown = (pre.filter(F.upper("stmt").isin(*STATEMENTS)).groupBy("tag", "adsh")
             .agg(*(F.max((F.upper("stmt") == stmt).cast("int")).alias(stmt) for stmt in STATEMENTS)))
    filings = shown.groupBy("tag").agg(F.count("*").alias("every"), *(F.sum(stmt).alias(stmt) for stmt in STATEMENTS))
    most = F.greatest(*STATEMENTS)
    first_with_most = F.coalesce(*(F.when(F.col(stmt) == most, stmt) for stmt in STATEMENTS))
    return filings.select("tag", first_with_most.alias("stmt"), most.alias("filings"), (most / F.col("every")).alias("share"))


def numbers_without_line(sub: DataFrame, num: DataFrame, pre: DataFrame) -> DataFrame:
    """Usable numbers of known filings that have no presentation line, each with the statement where its element usually stands.

    The lines are looked up first, since most numbers have one: only the rest is shuffled again to look up filings.
    """
    lost = (usable_numbers(num).drop("footnote").join(pre.select("adsh", "tag").distinct(), ["adsh", "tag"], "left_anti")
            .join(sub.select("adsh"), "adsh", "left_semi"))
    return lost.join(usual_statements(pre), "tag", "left").select(
        "adsh", "tag", "version", "coreg", "ddate", "qtrs", "uom", "value", "batch", "stmt", "filings", "share")


def unplaced_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbers that the statement tables lose for want of a presentation line, placed as most other filings do."""
    return numbers_without_line(*read_tables(spark, tables_dir, "sub", "num", "pre"))


_RATIOS_SQL = " UNION ALL ".join(
    f"SELECT cik, fiscal_year, '{name}' AS ratio, CAST({part} AS DOUBLE) / CAST({whole} AS DOUBLE) AS value FROM years WHERE {whole} <> 0"
    for name, (part, whole) in RATIOS.items())

PEER_COMPARISON_SQL = f"""
WITH years AS ({ANNUAL_FUNDAMENTALS_SQL}),
ratios AS (
  {_RATIOS_SQL} UNION ALL
  SELECT a.cik, a.fiscal_year, 'revenue_growth', CAST(a.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) - 1
  FROM years a JOIN years b ON a.cik = b.cik AND a.fiscal_year = b.fiscal_year + 1 WHERE b.revenue <> 0),
industries AS (
  SELECT {normalize_cik_sql('cik')} AS cik, left(lpad(sic, 4, '0'), 2) AS industry FROM sub WHERE regexp_full_match(sic, '[0-9]{{1,4}}')
  QUALIFY row_number() OVER (PARTITION BY {normalize_cik_sql('cik')} ORDER BY {yyyymmdd_sql('filed')} DESC NULLS LAST, adsh DESC) = 1)
SELECT cik, fiscal_year, ratio, value, industry,
       CASE WHEN industry IS NOT NULL THEN count(*) OVER (PARTITION BY industry, fiscal_year, ratio) END,
       CASE WHEN industry IS NOT NULL THEN rank() OVER (PARTITION BY industry, fiscal_year, ratio ORDER BY value DESC) END,
       CASE WHEN industry IS NOT NULL THEN median(value) OVER (PARTITION BY industry, fiscal_year, ratio) END
FROM ratios LEFT JOIN industries USING (cik) WHERE value IS NOT NULL
"""

SCALE_ERRORS_SQL = f"""
WITH reports AS (
  SELECT cik, adsh, tag, uom, qtrs, ddate, value FROM {NUMBERS_SQL} n
  JOIN (SELECT DISTINCT adsh, {normalize_cik_sql('cik')} AS cik FROM sub) f USING (adsh) WHERE coreg IS NULL
  QUALIFY row_number() OVER (PARTITION BY adsh, tag, uom, qtrs, ddate ORDER BY batch DESC NULLS LAST, value DESC) = 1),
series AS (SELECT cik, tag, uom, qtrs, median(abs(value)) AS typical FROM reports WHERE value <> 0 GROUP BY ALL HAVING count(*) >= 3)
SELECT cik, adsh, tag, uom, qtrs, ddate, value, typical, abs(value) / typical FROM reports JOIN series USING (cik, tag, uom, qtrs)
WHERE value <> 0 AND (abs(value) >= 1000 * typical OR 1000 * abs(value) <= typical)
"""

UNPLACED_NUMBERS_SQL = f"""
WITH shown AS (SELECT DISTINCT tag, adsh, upper(stmt) AS stmt FROM pre WHERE upper(stmt) IN ('BS', 'IS', 'CF')),
places AS (
  SELECT tag, stmt, count(*) AS filings, count(*) / (SELECT count(DISTINCT adsh) FROM shown s WHERE s.tag = shown.tag) AS share
  FROM shown GROUP BY tag, stmt
  QUALIFY row_number() OVER (PARTITION BY tag ORDER BY count(*) DESC, array_position(['BS', 'IS', 'CF'], stmt)) = 1)
SELECT adsh, n.tag, version, coreg, ddate, qtrs, uom, value, batch, stmt, filings, share
FROM {NUMBERS_SQL} n LEFT JOIN places p ON p.tag = n.tag
WHERE adsh IN (SELECT adsh FROM sub) AND NOT EXISTS (SELECT 1 FROM pre WHERE pre.adsh = n.adsh AND pre.tag = n.tag)
"""
