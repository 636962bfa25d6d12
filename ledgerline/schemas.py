"""Declared schemas of the tables the jobs produce. Nothing is inferred."""

from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DoubleType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampNTZType,
)


def _s(*fields: tuple) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


SUB_COLUMNS = ["adsh", "cik", "name", "sic", "countryba", "stprba", "cityba", "form", "period",
               "fy", "fp", "filed", "accepted", "prevrpt", "nciks"]
NUM_COLUMNS = ["adsh", "tag", "version", "coreg", "ddate", "qtrs", "uom", "value", "footnote"]
PRE_COLUMNS = ["adsh", "report", "line", "stmt", "inpth", "rfile", "tag", "version", "plabel", "negating"]
TAG_COLUMNS = ["tag", "version", "custom", "abstract", "datatype", "iord", "crdr", "tlabel", "doc"]

# Statement facts: one row per reported number and presentation line.
STATEMENT_FACT = _s(
    ("stmt", StringType()), ("ticker", StringType()), ("cik", StringType()), ("name", StringType()),
    ("filing_date", DateType()), ("fiscal_year", IntegerType()), ("fiscal_period", StringType()),
    ("tag", StringType()), ("value", DoubleType()), ("unit", StringType()), ("batch", StringType()),
)
STATEMENT_FACT_COLUMNS = [f.name for f in STATEMENT_FACT.fields]

STATEMENT_DATA = _s(("tag", StringType()), ("value", DoubleType()), ("unit", StringType()))
FILING_ELEMENT = _s(("adsh", StringType()), ("filing_date", StringType()), ("fiscal_year", StringType()),
                    ("statement_data", STATEMENT_DATA))
# One nested document per company.
COMPANY_DOCUMENT = _s(("cik", StringType()), ("company_name", StringType()),
                      ("filings", ArrayType(FILING_ELEMENT, True)))

# Flattened document facts.
DOCUMENT_FACT = _s(
    ("cik", StringType()), ("company_name", StringType()), ("filing_date", DateType()),
    ("fiscal_year", IntegerType()), ("adsh", StringType()), ("tag", StringType()),
    ("value", DoubleType()), ("unit", StringType()), ("created_at", TimestampNTZType()),
)

# Lines of landed text files.
LANDED_LINE = _s(("path", StringType()), ("arrived_at", TimestampNTZType()), ("line_no", LongType()),
                 ("line", StringType()))

# Per-member load report of the raw loader.
LOAD_REPORT = _s(("batch", StringType()), ("path", StringType()), ("member", StringType()),
                 ("success", BooleanType()), ("rows", LongType()))
