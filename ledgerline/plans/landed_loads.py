"""Batch loads of landed text files: ticker files and statement CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import finite_number, whole_number
from ledgerline.session import new_run_dir
from ledgerline.sources.landed import (
    distinct_lines, header_positions, latest_deliveries, quoted_field_count, split_first_tab, tab_fields,
)
from ledgerline.sources.sinks import write_partitioned
from ledgerline.sources.text_files import select_quarter
from ledgerline.tables import read_if_written, read_table

EXPORT_COLUMNS = ["ticker", "cik", "filing_date", "fiscal_year", "fiscal_period", "tag", "value", "unit"]
EXPORT_TEXT_SCHEMA = ", ".join(f"{c} string" for c in EXPORT_COLUMNS)


def ticker_lines(lines: DataFrame) -> DataFrame:
    """Headerless ``ticker<TAB>cik`` lines of every ``ticker.txt`` delivery."""
    files = distinct_lines(lines.filter(F.col("path").endswith("ticker.txt")))
    ticker, cik = split_first_tab(F.col("line"))
    return files.select("path", "arrived_at", "line_no", ticker.alias("ticker"), cik.alias("cik"))


def ticker_file_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticker-to-company rows of the landed ticker files (empty if there are none)."""
    return ticker_lines(read_table(spark, tables_dir, "landed_files"))


TICKER_FILE_SCAN_SQL = """
WITH l AS (SELECT DISTINCT * FROM landed_files WHERE path LIKE '%ticker.txt')
SELECT path, arrived_at, line_no,
       nullif(CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, 1, strpos(line, chr(9)) - 1) ELSE line END, '')
         AS ticker,
       nullif(CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, strpos(line, chr(9)) + 1) END, '') AS cik
FROM l
"""


FILING_FIELDS = ["adsh", "cik", "name", "form", "period", "fy", "fp", "filed"]
# Of the last part of a path: a quarter from 2009 to 2024, then anything that ends in sub.txt.
_FILING_FILE = r"(?:^|/)((?:2009|201[0-9]|202[0-4])q[1-4])[^/]*sub\.txt$"


def landed_filing_rows(lines: DataFrame) -> DataFrame:
    """Every line but the header of the landed filing files, with its quarter as ``batch`` and its fields by header name.

    The latest delivery of each path counts. Headers may have any order, letter case, blanks and a byte-order mark; a column
    that a header lacks is NULL, as are empty and missing fields.
    """
    files = latest_deliveries(distinct_lines(lines.filter(F.col("path").rlike(_FILING_FILE))))
    headers = files.filter("line_no = 1").select("path", *(
        place.alias(f"at_{name}") for name, place in zip(FILING_FIELDS, header_positions(F.col("line"), FILING_FIELDS))))
    rows = files.filter("line_no > 1").join(headers, "path", "left").withColumn("fields", tab_fields(F.col("line")))
    field = lambda name: F.nullif(F.get("fields", F.when(F.col(f"at_{name}") > 0, F.col(f"at_{name}") - 1)), F.lit(""))
    return rows.select(F.regexp_extract("path", _FILING_FILE, 1).alias("batch"), "path", "line_no", *(field(name).alias(name) for name in FILING_FIELDS))


def scan_quarter(lines: DataFrame, year: int, quarter: int) -> DataFrame:
    """``landed_filing_rows`` of one quarter. A quarter outside 2009 to 2024 and one without files are errors."""
    own = select_quarter(lines.withColumn("batch", F.regexp_extract("path", _FILING_FILE, 1)), year, quarter).drop("batch")
    if own.isEmpty():
        raise ValueError(f"no filing files of {year}q{quarter}")
    return landed_filing_rows(own)


def quarter_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed filing files of all quarters as a text table."""
    return landed_filing_rows(read_table(spark, tables_dir, "landed_files"))


def _quarter_scan_sql() -> str:
    fields = ", ".join(f"nullif(f[list_position(h, '{name}')], '') AS {name}" for name in FILING_FIELDS)
    return f"""
WITH l AS (SELECT DISTINCT *, regexp_extract(path, '(?:^|/)((?:2009|201[0-9]|202[0-4])q[1-4])[^/]*sub\\.txt$', 1) AS batch FROM landed_files),
files AS (SELECT * FROM l WHERE batch <> '' QUALIFY arrived_at = max(arrived_at) OVER (PARTITION BY path)),
heads AS (SELECT path, list_transform(string_split(line, chr(9)), lambda x: lower(trim(replace(x, chr(65279), '')))) AS h FROM files WHERE line_no = 1),
rows AS (SELECT files.*, h, string_split(line, chr(9)) AS f FROM files LEFT JOIN heads USING (path) WHERE line_no > 1)
SELECT batch, path, line_no, {fields} FROM rows
"""


QUARTER_SCAN_SQL = _quarter_scan_sql()


def parse_statement_exports(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split statement CSV export lines into typed records and rejects.

    Only the latest delivery of each ``exports/…/*.csv`` path counts; line 1
    is the header. A good record has exactly eight fields (quotes respected)
    and every non-empty field fits its type. Returns ``(records, rejects)``;
    rejects carry ``path, line_no, line, reason``.
    """
    files = lines.filter(F.col("path").startswith("exports/") & F.col("path").endswith(".csv"))
    body = latest_deliveries(distinct_lines(files)).filter(F.col("line_no") > 1)
    n_fields, well_quoted = quoted_field_count(F.col("line"))
    parsed = body.select(
        "path", "line_no", "line", n_fields.alias("_n"), well_quoted.alias("_quoted"),
        F.from_csv(F.col("line"), EXPORT_TEXT_SCHEMA,
                   {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}).alias("f"))
    text = {c: F.nullif(F.col(f"f.{c}"), F.lit("")) for c in EXPORT_COLUMNS}
    date_ok = text["filing_date"].rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    typed = {
        "filing_date": F.when(date_ok, F.try_to_date(text["filing_date"], "yyyy-MM-dd")),
        "fiscal_year": whole_number(text["fiscal_year"]),
        "value": finite_number(text["value"]),
    }
    fits = F.lit(True)
    for c, v in typed.items():
        fits = fits & (text[c].isNull() | v.isNotNull())
    statement = F.regexp_extract(F.col("path"), r"([^/]+)\.csv$", 1)
    checked = parsed.select(
        "path", "line_no", "line", statement.alias("statement"),
        *[typed.get(c, text[c]).alias(c) for c in EXPORT_COLUMNS],
        F.when(~F.col("_quoted"), F.lit("unbalanced quotes"))
         .when(F.col("_n") != len(EXPORT_COLUMNS), F.concat(F.lit("fields: "), F.col("_n").cast("string")))
         .when(~fits, F.lit("value does not fit its type")).alias("reason"))
    records = checked.filter(F.col("reason").isNull()).select("path", "line_no", "statement", *EXPORT_COLUMNS)
    rejects = checked.filter(F.col("reason").isNotNull()).select("path", "line_no", "line", "reason")
    return records, rejects


def tolerant_csv_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load statement CSV exports into one typed table per statement; keep rejects.

    Returns the loaded records. Rejected lines are stored beside the tables
    with their path, line number, text and reason.
    """
    lines = read_table(spark, tables_dir, "landed_files")
    run = new_run_dir(spark, "tolerant_csv_load")
    records, rejects = parse_statement_exports(lines)
    write_partitioned(records, f"{run}/tables", ["statement"])
    rejects.write.mode("append").parquet(f"{run}/rejects")
    stored = read_if_written(spark, f"{run}/tables", records.schema)
    return stored.select("path", "line_no", "statement", *EXPORT_COLUMNS)


def statement_export_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines set aside by the tolerant loader: path, line number, text and reason."""
    _, rejects = parse_statement_exports(read_table(spark, tables_dir, "landed_files"))
    return rejects
