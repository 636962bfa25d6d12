"""Figures that span a company's filings: yearly fundamentals, restatements, single quarters and presented statements.

A filing may report one figure several times (redelivered quarters, other taxonomy versions). The latest delivery
counts, then the largest value. These choices are aggregates over structs, so they combine before the shuffle and a
filing or company with very many numbers is no hot spot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import finite_number, normalize_cik, whole_number, yyyymmdd_date
from ledgerline.plans.sql_text import finite_number_sql, normalize_cik_sql, whole_number_sql, yyyymmdd_sql
from ledgerline.plans.statements import (
    BALANCE_SHEET_MEASURES, CASH_FLOW_MEASURES, INCOME_STATEMENT_MEASURES, STATEMENTS,
)
from ledgerline.tables import read_tables

ANNUAL_FORMS = ("10-K", "20-F", "40-F", "10-K/A", "20-F/A", "40-F/A")


def usable_numbers(num: DataFrame) -> DataFrame:
    """Numbers whose value is a finite number, as a double."""
    return num.withColumn("value", finite_number(F.col("value"))).filter("value is not null")


def value_of_latest(*order: str) -> Column:
    """The value of the row that is last by ``order``, then by value. NULL comes first."""
    return F.max(F.struct(*order, "value"))["value"]


def fundamentals_by_year(sub: DataFrame, num: DataFrame) -> DataFrame:
    """One row per company and fiscal year with nine measures from its annual reports.

    Only US-dollar amounts of the whole company for the reported period count: balances at its end, flows over its
    four quarters. Each measure comes from the report filed last that has it.
    """
    flows = INCOME_STATEMENT_MEASURES | CASH_FLOW_MEASURES
    measures = BALANCE_SHEET_MEASURES | flows
    reports = (sub.filter(F.upper("form").isin(*ANNUAL_FORMS) & yyyymmdd_date(F.col("period")).isNotNull())
               .select("adsh", normalize_cik(F.col("cik")).alias("cik"), whole_number(F.col("fy")).alias("fiscal_year"),
                       F.col("period").alias("ddate"), yyyymmdd_date(F.col("filed")).alias("filed"))
               .filter("fiscal_year is not null").distinct())
    balances = F.col("tag").isin(*BALANCE_SHEET_MEASURES.values()) & (F.col("qtrs") == "0")
    amounts = usable_numbers(num.filter((F.col("uom") == "USD") & F.col("coreg").isNull()
                                  & (balances | F.col("tag").isin(*flows.values()) & (F.col("qtrs") == "4"))))
    chosen = (amounts.select("adsh", "ddate", "tag", "batch", "value").join(reports, ["adsh", "ddate"])
              .groupBy("cik", "fiscal_year", "tag").agg(value_of_latest("filed", "adsh", "batch").alias("value")))
    wide = chosen.groupBy("cik", "fiscal_year").agg(
        *[F.max(F.when(F.col("tag") == tag, F.col("value"))).alias(name) for name, tag in measures.items()])
    return wide.select("cik", "fiscal_year", *[F.round(name, 2).try_cast("decimal(18,2)").alias(name) for name in measures])


def annual_fundamentals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balance-sheet, income and cash-flow figures per company and fiscal year."""
    return fundamentals_by_year(*read_tables(spark, tables_dir, "sub", "num"))


FIGURE = ["cik", "tag", "coreg", "ddate", "qtrs", "uom"]


def filings_by_date(sub: DataFrame) -> DataFrame:
    """Each filing with its company and filing date; those without a date have no place in the order and are left out."""
    return (sub.select("adsh", normalize_cik(F.col("cik")).alias("cik"), yyyymmdd_date(F.col("filed")).alias("filed"))
            .filter("filed is not null").distinct())


def restatements(sub: DataFrame, num: DataFrame) -> DataFrame:
    """Figures to which a company's filings give different values, with the first and the last of them."""
    per_filing = usable_numbers(num).groupBy("adsh", *FIGURE[1:]).agg(value_of_latest("batch").alias("value"))
    report = F.struct("filed", "adsh", "value")
    return (per_filing.join(filings_by_date(sub), "adsh").groupBy(*FIGURE)
            .agg(F.min(report).alias("first"), F.max(report).alias("last"), F.count("*").alias("filings"),
                 F.min("value").alias("low"), F.max("value").alias("high"))
            .filter("low != high")
            .selectExpr(*FIGURE, "first.adsh as first_adsh", "first.value as first_value", "last.adsh as last_adsh",
                        "last.value as last_value", "filings"))


def restated_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Figures that a company later reported differently."""
    return restatements(*read_tables(spark, tables_dir, "sub", "num"))


def flow_numbers(sub: DataFrame, num: DataFrame) -> DataFrame:
    """Numbers of whole companies over one to four quarters that end with a month, with company and filing date."""
    filings = sub.select("adsh", normalize_cik(F.col("cik")).alias("cik"),
                         yyyymmdd_date(F.col("filed")).alias("filed")).distinct()
    return (usable_numbers(num.filter(F.col("coreg").isNull() & F.col("qtrs").isin("1", "2", "3", "4")))
            .withColumn("quarter_end", yyyymmdd_date(F.col("ddate"))).filter("quarter_end = last_day(quarter_end)")
            .withColumnRenamed("uom", "unit").join(filings, "adsh"))


def single_quarters(sub: DataFrame, num: DataFrame) -> DataFrame:
    """Values of single quarters: as reported, or the difference of two figures that begin together and end a quarter apart.

    Each figure is needed at its own quarter and at the next one, so it is sent to both; one aggregation then sees
    all figures that a quarter's value can come from.
    """
    figures = (flow_numbers(sub, num).groupBy("cik", "tag", "unit", "quarter_end", "qtrs")
               .agg(value_of_latest("filed", "adsh", "batch").alias("value")))
    sent = figures.select("cik", "tag", "unit", "qtrs", "value", F.explode(F.expr(
        "map(quarter_end, false, last_day(add_months(quarter_end, 3)), true)")).alias("quarter_end", "earlier"))
    over = {(k, earlier): F.max(F.when((F.col("qtrs") == str(k)) & (F.col("earlier") == earlier), F.col("value")))
            for k in range(1, 5) for earlier in (False, True)}
    return (sent.groupBy("cik", "tag", "unit", "quarter_end")
            .agg(over[1, False].alias("reported"),
                 F.coalesce(*[over[k, False] - over[k - 1, True] for k in (2, 3, 4)]).alias("difference"))
            .select("cik", "tag", "unit", "quarter_end", F.coalesce("reported", "difference").alias("value"),
                    F.col("reported").isNull().alias("derived"))
            .filter("value is not null"))


def standalone_quarters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Income and cash-flow figures of one to four quarters as values of single quarters."""
    return single_quarters(*read_tables(spark, tables_dir, "sub", "num"))


def statements_as_presented(sub: DataFrame, num: DataFrame, pre: DataFrame) -> DataFrame:
    """Every line of the three statements with each of its figures; a line without figures stays, with NULLs.

    Lines keep their place, label and sign: values of lines that are shown negated are reversed.
    """
    lines = pre.filter(F.upper("stmt").isin(*STATEMENTS)).distinct().select(
        "adsh", F.upper("stmt").alias("stmt"), whole_number(F.col("report")).alias("report"),
        whole_number(F.col("line")).alias("line"), "tag", F.coalesce("plabel", "tag").alias("label"), "negating")
    figures = (usable_numbers(num.filter("coreg is null")).groupBy("adsh", "tag", "ddate", "qtrs", "uom")
               .agg(value_of_latest("batch").alias("value")))
    filings = sub.select("adsh", normalize_cik(F.col("cik")).alias("cik"), "name").distinct()
    shown = F.when(F.col("value") == 0, 0.0).when(F.col("negating") == "1", -F.col("value")).otherwise(F.col("value"))
    return lines.join(figures, ["adsh", "tag"], "left").join(filings, "adsh", "left").select(
        "adsh", "cik", "name", "stmt", "report", "line", "tag", "label", yyyymmdd_date(F.col("ddate")).alias("period_end"),
        whole_number(F.col("qtrs")).alias("quarters"), F.col("uom").alias("unit"), shown.alias("value"))


def presented_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every filing's balance sheet, income statement and cash flow as the company presented them."""
    return statements_as_presented(*read_tables(spark, tables_dir, "sub", "num", "pre"))


FILINGS_SQL = (f"(SELECT DISTINCT adsh, {normalize_cik_sql('cik')} AS cik, name, {yyyymmdd_sql('filed')} AS filed, "
                f"upper(form) AS form, period, {whole_number_sql('fy')} AS fy FROM sub)")
NUMBERS_SQL = f"(SELECT * REPLACE ({finite_number_sql('value')} AS value) FROM num WHERE {finite_number_sql('value')} IS NOT NULL)"
_LATEST_SQL = "ORDER BY filed DESC NULLS LAST, adsh DESC, batch DESC NULLS LAST, value DESC"


def _fundamentals_sql() -> str:
    balances = ", ".join(f"'{t}'" for t in BALANCE_SHEET_MEASURES.values())
    flows = ", ".join(f"'{t}'" for t in (INCOME_STATEMENT_MEASURES | CASH_FLOW_MEASURES).values())
    columns = ", ".join(
        f"CAST(round(CAST(CAST(max(value) FILTER (tag = '{tag}') AS VARCHAR) AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS {name}"
        for name, tag in (BALANCE_SHEET_MEASURES | INCOME_STATEMENT_MEASURES | CASH_FLOW_MEASURES).items())
    return f"""
SELECT cik, fy AS fiscal_year, {columns} FROM (
  SELECT cik, fy, tag, value FROM {NUMBERS_SQL} n JOIN {FILINGS_SQL} f USING (adsh)
  WHERE form IN {ANNUAL_FORMS} AND fy IS NOT NULL AND {yyyymmdd_sql('period')} IS NOT NULL AND ddate = period
    AND coreg IS NULL AND uom = 'USD' AND (tag IN ({balances}) AND qtrs = '0' OR tag IN ({flows}) AND qtrs = '4')
  QUALIFY row_number() OVER (PARTITION BY cik, fy, tag {_LATEST_SQL}) = 1)
GROUP BY cik, fy
"""


ANNUAL_FUNDAMENTALS_SQL = _fundamentals_sql()

RESTATED_NUMBERS_SQL = f"""
WITH reported AS (
  SELECT cik, tag, coreg, ddate, qtrs, uom, filed, adsh, value FROM {NUMBERS_SQL} n JOIN {FILINGS_SQL} f USING (adsh)
  WHERE filed IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY adsh, tag, coreg, ddate, qtrs, uom ORDER BY batch DESC NULLS LAST, value DESC) = 1)
SELECT cik, tag, coreg, ddate, qtrs, uom, first(adsh ORDER BY filed, adsh), first(value ORDER BY filed, adsh),
       last(adsh ORDER BY filed, adsh), last(value ORDER BY filed, adsh), count(*)
FROM reported GROUP BY ALL HAVING count(DISTINCT value) > 1
"""

#: Two named subqueries: ``figures`` over one to four quarters, and the single ``quarters`` that follow from them.
QUARTERS_SQL = f"""figures AS (
  SELECT cik, tag, uom, {yyyymmdd_sql('ddate')} AS day, CAST(qtrs AS INT) AS k, value
  FROM {NUMBERS_SQL} n JOIN {FILINGS_SQL} f USING (adsh)
  WHERE coreg IS NULL AND qtrs IN ('1', '2', '3', '4') AND {yyyymmdd_sql('ddate')} = last_day({yyyymmdd_sql('ddate')})
  QUALIFY row_number() OVER (PARTITION BY cik, tag, uom, ddate, qtrs {_LATEST_SQL}) = 1),
options AS (
  SELECT cik, tag, uom, day, k, value, false AS derived FROM figures WHERE k = 1
  UNION ALL
  SELECT a.cik, a.tag, a.uom, a.day, a.k, a.value - b.value, true FROM figures a JOIN figures b
    ON a.cik = b.cik AND a.tag = b.tag AND a.uom = b.uom AND b.k = a.k - 1 AND b.day = last_day(a.day - INTERVAL 3 MONTH)),
quarters AS (
  SELECT cik, tag, uom, day, value, derived FROM options
  QUALIFY row_number() OVER (PARTITION BY cik, tag, uom, day ORDER BY k) = 1)"""

STANDALONE_QUARTERS_SQL = f"WITH {QUARTERS_SQL} SELECT * FROM quarters"

PRESENTED_STATEMENTS_SQL = f"""
WITH figures AS (
  SELECT adsh, tag, ddate, qtrs, uom, value FROM {NUMBERS_SQL} WHERE coreg IS NULL
  QUALIFY row_number() OVER (PARTITION BY adsh, tag, ddate, qtrs, uom ORDER BY batch DESC NULLS LAST, value DESC) = 1)
SELECT l.adsh, f.cik, f.name, upper(stmt), {whole_number_sql('report')}, {whole_number_sql('line')}, l.tag,
       coalesce(plabel, l.tag), {yyyymmdd_sql('ddate')}, {whole_number_sql('qtrs')}, uom,
       CASE WHEN value = 0 THEN 0 WHEN negating = '1' THEN -value ELSE value END
FROM (SELECT DISTINCT * FROM pre WHERE upper(stmt) IN ('BS', 'IS', 'CF')) l
LEFT JOIN figures n ON l.adsh = n.adsh AND l.tag = n.tag
LEFT JOIN (SELECT DISTINCT adsh, cik, name FROM {FILINGS_SQL}) f ON l.adsh = f.adsh
"""
