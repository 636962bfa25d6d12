"""Reshaping jobs over the raw tables: projections, clean-up, pivots, unions, dedup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import columns, reshape, unions
from ledgerline.plans.statements import LATEST_NUMBERS_SQL, latest_numbers
from ledgerline.schemas import NUM_COLUMNS, PRE_COLUMNS
from ledgerline.tables import read_table

STATEMENT_CODES_TO_COUNT = ["BS", "IS", "CF", "EQ"]
TAG_ATTRIBUTES = ["custom", "abstract", "datatype", "iord", "crdr"]


def filings_without_audit_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filing columns except acceptance time and amendment counters, prefixed ``sub_``."""
    sub = read_table(spark, tables_dir, "sub")
    return columns.star(sub, except_=["ACCEPTED", "Prevrpt", "nciks"], prefix="sub_")


FILINGS_WITHOUT_AUDIT_COLUMNS_SQL = """
SELECT adsh AS sub_adsh, cik AS sub_cik, name AS sub_name, sic AS sub_sic, countryba AS sub_countryba,
       stprba AS sub_stprba, cityba AS sub_cityba, form AS sub_form, period AS sub_period, fy AS sub_fy,
       fp AS sub_fp, filed AS sub_filed, batch AS sub_batch
FROM sub
"""


def numbers_with_empty_as_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The numbers table with every '' turned into NULL."""
    return columns.nullcheck_table(read_table(spark, tables_dir, "num"))


_ALL_NUM = [*NUM_COLUMNS, "batch"]
NUMBERS_WITH_EMPTY_AS_NULL_SQL = "SELECT " + ", ".join(f"nullif({c}, '') AS {c}" for c in _ALL_NUM) + " FROM num"


def unit_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct units, most frequent first, with their row counts and rank."""
    return reshape.column_values(read_table(spark, tables_dir, "num"), "uom")


UNIT_FREQUENCIES_SQL = """
SELECT uom AS value, count(*) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, uom ASC NULLS LAST) AS INTEGER) AS rank
FROM num GROUP BY uom
"""


def elements_by_latest_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Element names of reported numbers, most recently delivered first."""
    return reshape.column_values(read_table(spark, tables_dir, "num"), "tag", order_by={"last_batch": F.max("batch")})


ELEMENTS_BY_LATEST_DELIVERY_SQL = """
SELECT tag AS value, max(batch) AS last_batch,
       CAST(row_number() OVER (ORDER BY max(batch) DESC, tag ASC NULLS LAST) AS INTEGER) AS rank
FROM num GROUP BY tag
"""


def lines_per_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per filing, the number of presentation lines on each main statement."""
    pre = read_table(spark, tables_dir, "pre")
    return reshape.pivot(pre, ["adsh"], "stmt", STATEMENT_CODES_TO_COUNT, agg="sum", prefix="n_")


LINES_PER_STATEMENT_SQL = "SELECT adsh, " + ", ".join(
    f"CAST(sum(CASE WHEN stmt = '{v}' THEN 1 ELSE 0 END) AS BIGINT) AS n_{v}"
    for v in STATEMENT_CODES_TO_COUNT) + " FROM pre GROUP BY adsh"


def element_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Element dictionary attributes as (tag, version, field_name, value) rows."""
    tag = read_table(spark, tables_dir, "tag")
    return reshape.unpivot(tag, exclude=["tag", "version"], remove=["tlabel", "doc"])


ELEMENT_ATTRIBUTES_SQL = "\nUNION ALL\n".join(
    f"SELECT tag, version, '{c}' AS field_name, CAST({c} AS VARCHAR) AS value FROM tag" for c in TAG_ATTRIBUTES)


def latest_number_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per number key, keeping the latest delivered quarter's row."""
    return latest_numbers(read_table(spark, tables_dir, "num"))


LATEST_NUMBER_VERSIONS_SQL = LATEST_NUMBERS_SQL


def numbers_and_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbers and presentation lines stacked by column name, tagged with their table."""
    num, pre = read_table(spark, tables_dir, "num"), read_table(spark, tables_dir, "pre")
    return unions.union_relations([("num", num), ("pre", pre)])


_PRE_ONLY = [c for c in PRE_COLUMNS if c not in _ALL_NUM]
NUMBERS_AND_LINES_SQL = (
    "SELECT 'num' AS _dbt_source_relation, " + ", ".join(_ALL_NUM) + ", "
    + ", ".join(f"CAST(NULL AS VARCHAR) AS {c}" for c in _PRE_ONLY) + " FROM num\nUNION ALL\n"
    + "SELECT 'pre' AS _dbt_source_relation, "
    + ", ".join(c if c in PRE_COLUMNS or c == "batch" else f"CAST(NULL AS VARCHAR) AS {c}" for c in _ALL_NUM)
    + ", " + ", ".join(_PRE_ONLY) + " FROM pre")

RAW_VIEW_PREFIX = "filing_raw_"


def raw_tables_by_prefix(spark: SparkSession, tables_dir: str, prefix: str = RAW_VIEW_PREFIX) -> DataFrame:
    """Register numbers and presentation lines as catalog views and scan every view
    whose name starts with ``prefix`` as one union."""
    for name in ("num", "pre"):
        read_table(spark, tables_dir, name).createOrReplaceTempView(f"{prefix}{name}")
    return unions.union_by_prefix(spark, prefix)
