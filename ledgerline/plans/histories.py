"""Filings as histories: what was known about a figure or a company on a given day, and figures over the latest year.

Everything is first reduced to one row per figure or company and day. The windows then run over days, so a company
with very many filings or numbers is no hot spot.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions import normalize_cik, yyyymmdd_date
from ledgerline.plans.company_figures import FIGURE, FILINGS_SQL, NUMBERS_SQL, QUARTERS_SQL, filings_by_date, flow_numbers, usable_numbers
from ledgerline.plans.sql_text import normalize_cik_sql, yyyymmdd_sql
from ledgerline.tables import read_table, read_tables


def figure_versions(sub: DataFrame, num: DataFrame) -> DataFrame:
    """Every value of a figure with the days between which it was the latest known, ``known_to`` excluded.

    The last filing of a day counts. A filing that repeats the known value starts no new version; a value that is changed
    and later changed back has three.
    """
    daily = (usable_numbers(num).join(filings_by_date(sub), "adsh").groupBy(*FIGURE, F.col("filed").alias("known_from"))
             .agg(F.max(F.struct("adsh", "batch", "value")).alias("latest")))
    days = Window.partitionBy(*FIGURE).orderBy("known_from")
    changes = (daily.select(*FIGURE, "known_from", "latest.value", "latest.adsh")
               .withColumn("value_before", F.lag("value").over(days))
               .filter("value_before is null or value_before != value"))
    return changes.select(*FIGURE, "known_from", F.lead("known_from").over(days).alias("known_to"), "value", "adsh")


def figure_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All versions of all reported figures, so that an analysis of a past date can leave out later knowledge."""
    return figure_versions(*read_tables(spark, tables_dir, "sub", "num"))


MASTER_DATA = ("name", "sic", "countryba", "stprba", "cityba")
_BLANKS = " \t\r\n"


def company_versions(sub: DataFrame) -> DataFrame:
    """Name, industry and business address of each company with the days between which they held, ``valid_to`` excluded.

    An empty field states nothing, so the older text stays. Differences in case or in blanks at either end start no new version.
    """
    texts = [F.nullif(F.trim(F.col(c), F.lit(_BLANKS)), F.lit("")).alias(c) for c in MASTER_DATA]
    filings = sub.select(normalize_cik(F.col("cik")).alias("cik"), yyyymmdd_date(F.col("filed")).alias("valid_from"), "adsh", *texts)
    daily = (filings.filter("valid_from is not null").groupBy("cik", "valid_from")
             .agg(*(F.max(F.when(F.col(c).isNotNull(), F.struct("adsh", c)))[c].alias(c) for c in MASTER_DATA)))
    days = Window.partitionBy("cik").orderBy("valid_from")
    known = daily.select("cik", "valid_from", *(F.last(c, ignorenulls=True).over(days).alias(c) for c in MASTER_DATA))
    differs = [~F.lower(c).eqNullSafe(F.lag(F.lower(c)).over(days)) for c in MASTER_DATA]
    changes = (known.withColumn("changed", reduce(Column.__or__, differs, F.row_number().over(days) == 1))
               .filter("changed"))
    return changes.select("cik", "valid_from", F.lead("valid_from").over(days).alias("valid_to"), *MASTER_DATA)


def company_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company master data over time."""
    return company_versions(read_table(spark, tables_dir, "sub"))


def trailing_year(sub: DataFrame, num: DataFrame) -> DataFrame:
    """Figures over the four quarters up to each reported period end, and how they were found.

    ``reported``: as filed. ``rolled``: the last full year, plus what came since, minus the same quarters of the year
    before. ``summed``: four single quarters. Where a part is missing there is no row.
    """
    series = ["cik", "tag", "unit"]
    over = {k: F.max(F.when(F.col("qtrs") == str(k), F.struct("filed", "adsh", "batch", "value")))["value"].alias(f"over{k}")
            for k in range(1, 5)}
    ends = (flow_numbers(sub, num).groupBy(*series, F.col("quarter_end").alias("period_end")).agg(*over.values())
            .withColumn("month", F.year("period_end") * 12 + F.month("period_end")))

    def before(quarters: int, column: str) -> Column:
        months = Window.partitionBy(*series).orderBy("month").rangeBetween(-3 * quarters, -3 * quarters)
        return F.max(column).over(months)

    single = F.coalesce("over1", *(F.col(f"over{k}") - before(1, f"over{k - 1}") for k in (2, 3, 4)))
    rolled = F.coalesce(*(before(k, "over4") + F.col(f"over{k}") - before(4, f"over{k}") for k in (1, 2, 3)))
    summed = F.col("single") + before(1, "single") + before(2, "single") + before(3, "single")
    found = ends.withColumn("single", single).select(
        *series, "period_end", F.col("over4").alias("reported"), rolled.alias("rolled"), summed.alias("summed"))
    basis = F.when(F.col("reported").isNotNull(), "reported").when(F.col("rolled").isNotNull(), "rolled").otherwise("summed")
    return (found.select(*series, "period_end", F.coalesce("reported", "rolled", "summed").alias("value"), basis.alias("basis"))
            .filter("value is not null"))


def trailing_twelve_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Income and cash-flow figures over the latest twelve months at every reported period end."""
    return trailing_year(*read_tables(spark, tables_dir, "sub", "num"))


FIGURE_HISTORY_SQL = f"""
WITH daily AS (
  SELECT cik, tag, coreg, ddate, qtrs, uom, filed, value, adsh FROM {NUMBERS_SQL} n JOIN {FILINGS_SQL} f USING (adsh)
  WHERE filed IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY cik, tag, coreg, ddate, qtrs, uom, filed
                             ORDER BY adsh DESC, batch DESC NULLS LAST, value DESC) = 1),
changes AS (
  SELECT * FROM daily
  QUALIFY value IS DISTINCT FROM lag(value) OVER (PARTITION BY cik, tag, coreg, ddate, qtrs, uom ORDER BY filed))
SELECT cik, tag, coreg, ddate, qtrs, uom, filed,
       lead(filed) OVER (PARTITION BY cik, tag, coreg, ddate, qtrs, uom ORDER BY filed), value, adsh
FROM changes
"""


def _company_history_sql() -> str:
    blanks = "' ' || chr(9) || chr(10) || chr(13)"
    known = ", ".join(
        f"""(SELECT trim({c}, {blanks}) FROM sub s WHERE {normalize_cik_sql('s.cik')} = d.cik AND {yyyymmdd_sql('s.filed')} <= d.day
             AND trim({c}, {blanks}) <> '' ORDER BY {yyyymmdd_sql('s.filed')} DESC, adsh DESC LIMIT 1) AS {c}""" for c in MASTER_DATA)
    lowered = "lower(concat_ws(chr(1), " + ", ".join(f"coalesce({c}, chr(2))" for c in MASTER_DATA) + "))"
    return f"""
WITH days AS (SELECT DISTINCT {normalize_cik_sql('cik')} AS cik, {yyyymmdd_sql('filed')} AS day FROM sub WHERE {yyyymmdd_sql('filed')} IS NOT NULL),
known AS (SELECT cik, day, {known} FROM days d),
changes AS (SELECT * FROM known QUALIFY {lowered} IS DISTINCT FROM lag({lowered}) OVER (PARTITION BY cik ORDER BY day))
SELECT cik, day, lead(day) OVER (PARTITION BY cik ORDER BY day), {', '.join(MASTER_DATA)} FROM changes
"""


COMPANY_HISTORY_SQL = _company_history_sql()

TRAILING_TWELVE_MONTHS_SQL = f"""
WITH {QUARTERS_SQL},
found AS (
  SELECT cik, tag, uom, day, 0 AS place, value, 'reported' AS basis FROM figures WHERE k = 4
  UNION ALL
  SELECT a.cik, a.tag, a.uom, a.day, a.k, y.value + a.value - b.value, 'rolled' FROM figures a
  JOIN figures y ON y.cik = a.cik AND y.tag = a.tag AND y.uom = a.uom AND y.k = 4 AND y.day = last_day(a.day - to_months(3 * a.k))
  JOIN figures b ON b.cik = a.cik AND b.tag = a.tag AND b.uom = a.uom AND b.k = a.k AND b.day = last_day(a.day - to_months(12))
  WHERE a.k < 4
  UNION ALL
  SELECT a.cik, a.tag, a.uom, a.day, 4, sum(b.value), 'summed' FROM quarters a
  JOIN quarters b ON b.cik = a.cik AND b.tag = a.tag AND b.uom = a.uom
    AND b.day IN (a.day, last_day(a.day - to_months(3)), last_day(a.day - to_months(6)), last_day(a.day - to_months(9)))
  GROUP BY ALL HAVING count(*) = 4)
SELECT cik, tag, uom, day, value, basis FROM found
QUALIFY row_number() OVER (PARTITION BY cik, tag, uom, day ORDER BY place) = 1
"""
