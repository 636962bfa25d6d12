"""Data-quality checks over the raw filing tables.

Each job returns the violating rows of one check; an empty result means the
check passes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import batch_of_date, finite_number, whole_number, yyyymmdd_date
from ledgerline.operators import checks, columns
from ledgerline.operators.report import RowRule, row_check_report
from ledgerline.plans.sql_text import finite_number_sql, quarter_label_sql, whole_number_sql, yyyymmdd_sql
from ledgerline.session import new_run_dir
from ledgerline.tables import read_table

STATEMENT_CODES = ["BS", "IS", "CF", "EQ", "CI", "UN"]
DENIED_UNIT_SPELLINGS = ["usd", "pure"]
RECENCY_AS_OF = dt.datetime(2025, 6, 30)


def repeated_accession_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accession numbers that occur on more than one filing row."""
    return checks.unique(read_table(spark, tables_dir, "sub"), "adsh")


REPEATED_ACCESSION_NUMBERS_SQL = """
SELECT adsh AS unique_field, count(*) AS n_records
FROM sub WHERE adsh IS NOT NULL GROUP BY adsh HAVING count(*) > 1
"""


def filings_without_filing_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filing rows with no filing date."""
    return checks.not_null(read_table(spark, tables_dir, "sub"), "filed")


FILINGS_WITHOUT_FILING_DATE_SQL = "SELECT * FROM sub WHERE filed IS NULL"


def numbers_without_filing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbers whose accession number matches no filing (one row per number)."""
    num, sub = read_table(spark, tables_dir, "num"), read_table(spark, tables_dir, "sub")
    return checks.relationships(num, "adsh", sub, "adsh")


NUMBERS_WITHOUT_FILING_SQL = """
SELECT n.adsh AS from_field FROM num n
WHERE n.adsh IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sub s WHERE s.adsh = n.adsh)
"""


def unknown_statement_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statement codes outside the allowed list, with their row counts."""
    return checks.accepted_values(read_table(spark, tables_dir, "pre"), "stmt", STATEMENT_CODES)


UNKNOWN_STATEMENT_CODES_SQL = """
SELECT stmt AS value_field, count(*) AS n_records FROM pre
WHERE stmt IS NOT NULL AND stmt NOT IN ('BS', 'IS', 'CF', 'EQ', 'CI', 'UN') GROUP BY stmt
"""


def dollar_numbers_outside_annual_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """US-dollar numbers whose filing is not an annual report (form 10-K)."""
    num, sub = read_table(spark, tables_dir, "num"), read_table(spark, tables_dir, "sub")
    return checks.relationships_where(num, "adsh", sub, "adsh",
                                      from_condition=F.col("uom") == "USD",
                                      to_condition=F.col("form") == "10-K")


DOLLAR_NUMBERS_OUTSIDE_ANNUAL_REPORTS_SQL = """
SELECT n.adsh AS id, CAST(NULL AS VARCHAR) AS right_id FROM num n
WHERE n.uom = 'USD' AND n.adsh IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM sub s WHERE s.form = '10-K' AND s.adsh = n.adsh)
"""


def rowcounts_numbers_vs_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of numbers and of presentation lines per delivery quarter."""
    num, pre = read_table(spark, tables_dir, "num"), read_table(spark, tables_dir, "pre")
    return checks.equal_rowcount(num, pre, ["batch"])


ROWCOUNTS_NUMBERS_VS_LINES_SQL = """
WITH a AS (SELECT batch, count(*) AS count_a FROM num GROUP BY batch),
     b AS (SELECT batch, count(*) AS count_b FROM pre GROUP BY batch)
SELECT coalesce(a.batch, b.batch) AS batch, a.count_a, b.count_b,
       abs(a.count_a - b.count_b) AS diff_count
FROM a FULL OUTER JOIN b ON a.batch = b.batch
"""


def lines_not_fewer_than_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per quarter, how far presentation lines exceed numbers (1 when equal)."""
    num, pre = read_table(spark, tables_dir, "num"), read_table(spark, tables_dir, "pre")
    return checks.fewer_rows_than(pre, num, ["batch"])


LINES_NOT_FEWER_THAN_NUMBERS_SQL = """
WITH a AS (SELECT batch, count(*) AS c FROM pre GROUP BY batch),
     b AS (SELECT batch, count(*) AS c FROM num GROUP BY batch)
SELECT coalesce(a.batch, b.batch) AS batch, a.c AS count_our_model, b.c AS count_comparison_model,
       CAST(CASE WHEN a.c - b.c > 0 THEN a.c - b.c WHEN a.c = b.c THEN 1 ELSE 0 END AS BIGINT) AS row_count_delta
FROM a FULL OUTER JOIN b ON a.batch = b.batch
"""


def fiscal_years_out_of_range(spark: SparkSession, tables_dir: str,
                              first_year: int = 2009, last_year: int = 2024) -> DataFrame:
    """Filings whose fiscal year lies outside ``[first_year, last_year]``."""
    sub = read_table(spark, tables_dir, "sub")
    return checks.accepted_range(sub, whole_number(F.col("fy")), first_year, last_year)


FISCAL_YEARS_OUT_OF_RANGE_SQL = f"""
SELECT * FROM sub WHERE {whole_number_sql('fy')} NOT BETWEEN 2009 AND 2024
"""


def filed_before_period_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filings dated before their balance-sheet date."""
    sub = read_table(spark, tables_dir, "sub")
    return checks.expression_is_true(sub, yyyymmdd_date(F.col("filed")) >= yyyymmdd_date(F.col("period")))


FILED_BEFORE_PERIOD_END_SQL = f"""
SELECT * FROM sub WHERE NOT ({yyyymmdd_sql('filed')} >= {yyyymmdd_sql('period')})
"""


def denied_unit_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit spellings from the deny list that occur in the numbers."""
    return checks.not_accepted_values(read_table(spark, tables_dir, "num"), "uom", DENIED_UNIT_SPELLINGS)


DENIED_UNIT_SPELLINGS_SQL = "SELECT DISTINCT uom AS value_field FROM num WHERE uom IN ('usd', 'pure')"


def filings_without_footnotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filings none of whose numbers carries a footnote."""
    return checks.at_least_one(read_table(spark, tables_dir, "num").select("adsh", "footnote"),
                               "footnote", ["adsh"])


FILINGS_WITHOUT_FOOTNOTES_SQL = "SELECT adsh FROM num GROUP BY adsh HAVING count(footnote) = 0"


def single_unit_filings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filings that report every number in one unit."""
    return checks.not_constant(read_table(spark, tables_dir, "num"), "uom", ["adsh"])


SINGLE_UNIT_FILINGS_SQL = "SELECT adsh FROM num GROUP BY adsh HAVING count(DISTINCT uom) = 1"


def empty_reported_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbers whose value text is empty after trimming."""
    return checks.not_empty_string(read_table(spark, tables_dir, "num"), "value", trim_whitespace=True)


EMPTY_REPORTED_VALUES_SQL = "SELECT * FROM num WHERE trim(value) = ''"


def stale_landing_folders(spark: SparkSession, tables_dir: str, as_of: dt.datetime = RECENCY_AS_OF,
                          days: int = 30) -> DataFrame:
    """Landing folders (text before the first '/') with no file in the last ``days``."""
    files = read_table(spark, tables_dir, "landed_files").select(
        F.split_part(F.col("path"), F.lit("/"), F.lit(1)).alias("folder"), "arrived_at")
    return checks.recency(files, "arrived_at", "day", days, as_of, group_by=["folder"])


STALE_LANDING_FOLDERS_SQL = """
SELECT split_part(path, '/', 1) AS folder, max(arrived_at) AS most_recent,
       TIMESTAMP '2025-06-30 00:00:00' - INTERVAL 30 DAY AS threshold
FROM landed_files GROUP BY 1
HAVING max(arrived_at) < TIMESTAMP '2025-06-30 00:00:00' - INTERVAL 30 DAY
"""


def units_with_missing_values(spark: SparkSession, tables_dir: str, at_least: float = 0.985) -> DataFrame:
    """Units whose share of present values is below ``at_least``."""
    return checks.not_null_proportion(read_table(spark, tables_dir, "num"), "value", at_least, 1.0, ["uom"])


UNITS_WITH_MISSING_VALUES_SQL = """
SELECT uom, CAST(count(value) AS DOUBLE) / count(*) AS not_null_proportion FROM num GROUP BY uom
HAVING CAST(count(value) AS DOUBLE) / count(*) < 0.985 OR CAST(count(value) AS DOUBLE) / count(*) > 1
"""


def repeated_presentation_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(filing, report, line) combinations held by more than one presentation line."""
    return checks.unique_combination(read_table(spark, tables_dir, "pre"), ["adsh", "report", "line"])


REPEATED_PRESENTATION_POSITIONS_SQL = """
SELECT adsh, report, line FROM pre GROUP BY adsh, report, line HAVING count(*) > 1
"""


def batch_differs_from_filing_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filings whose delivery quarter differs from the quarter of their filing date."""
    sub = read_table(spark, tables_dir, "sub")
    return checks.assert_equal(sub, F.col("batch"), batch_of_date(yyyymmdd_date(F.col("filed"))))


BATCH_DIFFERS_FROM_FILING_QUARTER_SQL = f"""
SELECT * FROM sub WHERE batch <> {quarter_label_sql(yyyymmdd_sql('filed'), 'q')}
"""


def overlapping_reporting_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per company, period-to-filing intervals that are invalid or overlap the next one."""
    sub = read_table(spark, tables_dir, "sub")
    return checks.mutually_exclusive_ranges(
        sub, yyyymmdd_date(F.col("period")), yyyymmdd_date(F.col("filed")),
        partition_by=["cik"], gaps="allowed", zero_length_range_allowed=False)


OVERLAPPING_REPORTING_INTERVALS_SQL = f"""
WITH r AS (SELECT cik, {yyyymmdd_sql('period')} AS lower_bound, {yyyymmdd_sql('filed')} AS upper_bound FROM sub),
w AS (SELECT *, lead(lower_bound) OVER (PARTITION BY cik ORDER BY lower_bound ASC NULLS LAST,
                                                     upper_bound ASC NULLS LAST) AS next_lower
      FROM r)
SELECT cik, lower_bound, upper_bound FROM w
WHERE lower_bound IS NULL OR upper_bound IS NULL OR lower_bound >= upper_bound
   OR upper_bound > next_lower
"""


def line_number_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of a delivered file whose number is not the previous one plus 1."""
    lines = read_table(spark, tables_dir, "landed_files").select("path", "arrived_at", "line_no")
    return checks.sequential_values(lines, "line_no", 1, ["path", "arrived_at"])


LINE_NUMBER_BREAKS_SQL = """
WITH w AS (SELECT path, arrived_at, line_no,
                  lag(line_no) OVER (PARTITION BY path, arrived_at ORDER BY line_no) AS previous_line_no
           FROM landed_files)
SELECT path, arrived_at, line_no, previous_line_no FROM w
WHERE previous_line_no IS NOT NULL AND line_no <> previous_line_no + 1
"""


def numbers_changed_by_empty_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set difference between the numbers and the numbers with '' turned into NULL."""
    num = read_table(spark, tables_dir, "num")
    return checks.equality(num, columns.nullcheck_table(num))


_NUM_COLUMNS = ["adsh", "tag", "version", "coreg", "ddate", "qtrs", "uom", "value", "footnote", "batch"]
_NUM_NULLIFIED = ", ".join(f"nullif({c}, '') AS {c}" for c in _NUM_COLUMNS)
NUMBERS_CHANGED_BY_EMPTY_TO_NULL_SQL = f"""
WITH a AS (SELECT * FROM num), b AS (SELECT {_NUM_NULLIFIED} FROM num)
SELECT 'a_minus_b' AS which_diff, * FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT 'b_minus_a' AS which_diff, * FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
"""


def filing_histogram_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(filing, row count) pairs that differ between numbers and presentation lines."""
    num, pre = read_table(spark, tables_dir, "num"), read_table(spark, tables_dir, "pre")
    return checks.cardinality_equality(num, "adsh", pre, "adsh")


FILING_HISTOGRAM_MISMATCHES_SQL = """
WITH a AS (SELECT adsh AS value, count(*) AS num_rows FROM num GROUP BY adsh),
     b AS (SELECT adsh AS value, count(*) AS num_rows FROM pre GROUP BY adsh)
SELECT * FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT * FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
"""


def days_without_filings_before(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which filings were accepted although none was on the day before."""
    text = F.substring("accepted", 1, 10)
    day = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text, "yyyy-MM-dd"))
    days = read_table(spark, tables_dir, "sub").select(day.alias("accepted_on")).filter("accepted_on is not null").distinct()
    return checks.sequential_values(days, "accepted_on", unit="DAY")


DAYS_WITHOUT_FILINGS_BEFORE_SQL = """
WITH d AS (SELECT DISTINCT try_cast(substr(accepted, 1, 10) AS DATE) AS accepted_on FROM sub),
p AS (SELECT accepted_on, lag(accepted_on) OVER (ORDER BY accepted_on) AS previous_accepted_on FROM d WHERE accepted_on IS NOT NULL)
SELECT accepted_on, previous_accepted_on FROM p WHERE accepted_on <> previous_accepted_on + 1
"""


ACCESSION_NUMBER = "^[0-9]{10}-[0-9]{2}-[0-9]{6}$"
DELIVERY_QUARTER = "^[0-9]{4}q[1-4]$"


def number_rules() -> dict[str, RowRule]:
    """What every reported number must meet on its own. Rules of severity ``warn`` concern figures that can still be loaded."""
    value, period_end, quarters = F.col("value"), yyyymmdd_date(F.col("ddate")), whole_number(F.col("qtrs"))
    blank = value.isNull() | (F.trim(value) == "")
    return {
        "accession_number_is_well_formed": RowRule(~F.coalesce(F.col("adsh").rlike(ACCESSION_NUMBER), F.lit(False))),
        "element_is_given": RowRule(F.col("tag").isNull() | (F.trim("tag") == "")),
        "value_is_given": RowRule(blank, severity="warn"),
        "value_is_a_number": RowRule(~blank & finite_number(value).isNull()),
        "period_end_is_a_date": RowRule(period_end.isNull()),
        "period_ends_with_a_month": RowRule(period_end != F.last_day(period_end), severity="warn"),
        "duration_is_a_number_of_quarters": RowRule(quarters.isNull() | (quarters < 0)),
        "unit_is_spelled_as_agreed": RowRule(F.col("uom").isin(DENIED_UNIT_SPELLINGS)),
        "delivery_quarter_is_well_formed": RowRule(~F.coalesce(F.col("batch").rlike(DELIVERY_QUARTER), F.lit(False))),
        "period_ends_before_its_delivery_does": RowRule(batch_of_date(period_end) > F.col("batch"), severity="warn"),
    }


def number_row_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten checks on every reported number in one pass: failures and status of each. Violating rows are stored beside it."""
    return row_check_report(read_table(spark, tables_dir, "num"), number_rules(), new_run_dir(spark, "number_row_checks"))


def _number_row_checks_sql() -> str:
    day, quarters = yyyymmdd_sql("ddate"), whole_number_sql("qtrs")
    violated = {
        "accession_number_is_well_formed": (f"NOT coalesce(regexp_matches(adsh, '{ACCESSION_NUMBER}'), false)", "fail"),
        "element_is_given": ("tag IS NULL OR trim(tag) = ''", "fail"),
        "value_is_given": ("value IS NULL OR trim(value) = ''", "warn"),
        "value_is_a_number": (f"trim(value) <> '' AND {finite_number_sql('value')} IS NULL", "fail"),
        "period_end_is_a_date": (f"{day} IS NULL", "fail"),
        "period_ends_with_a_month": (f"{day} <> last_day({day})", "warn"),
        "duration_is_a_number_of_quarters": (f"{quarters} IS NULL OR {quarters} < 0", "fail"),
        "unit_is_spelled_as_agreed": ("uom IN ('usd', 'pure')", "fail"),
        "delivery_quarter_is_well_formed": (f"NOT coalesce(regexp_matches(batch, '{DELIVERY_QUARTER}'), false)", "fail"),
        "period_ends_before_its_delivery_does": (f"{quarter_label_sql(day, 'q')} > batch", "warn"),
    }
    return " UNION ALL ".join(
        f"""SELECT '{name}' AS "check", count(*) AS failures, CASE WHEN count(*) = 0 THEN 'pass' ELSE '{status}' END AS status
FROM num WHERE {condition}""" for name, (condition, status) in violated.items())


NUMBER_ROW_CHECKS_SQL = _number_row_checks_sql()
