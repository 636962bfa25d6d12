"""SQL spellings (DuckDB dialect) of the parsing rules in ``ledgerline.functions``.

They are used to write the expected-result SQL of the jobs, so that both sides read
text the same way.
"""


def finite_number_sql(col: str) -> str:
    """Trimmed text as a finite double, else NULL."""
    t = f"trim({col})"
    v = (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
         f"THEN TRY_CAST({t} AS DOUBLE) END")
    return f"(CASE WHEN isfinite({v}) THEN {v} END)"


def whole_number_sql(col: str) -> str:
    """'2021' or '2021.0' as an integer, else NULL."""
    t = f"trim({col})"
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.0*)?') "
            f"THEN TRY_CAST(regexp_extract({t}, '^([+-]?[0-9]+)', 1) AS INTEGER) END)")


def yyyymmdd_sql(col: str) -> str:
    """Eight-digit yyyyMMdd text as a date, else NULL."""
    return (f"(CASE WHEN regexp_full_match({col}, '[0-9]{{8}}') AND NOT starts_with({col}, '0000') "
            f"THEN CAST(try_strptime({col}, '%Y%m%d') AS DATE) END)")


def filing_date_sql(col: str) -> str:
    """yyyyMMdd, else a bare year as 1 January, else NULL."""
    year = (f"(CASE WHEN regexp_full_match({col}, '[0-9]{{4}}') AND {col} <> '0000' "
            f"THEN CAST(try_strptime({col} || '0101', '%Y%m%d') AS DATE) END)")
    return f"coalesce({yyyymmdd_sql(col)}, {year})"


def normalize_cik_sql(col: str) -> str:
    """Blanks removed, leading zeros dropped."""
    return f"regexp_replace(regexp_replace({col}, '\\s', '', 'g'), '^0+(.)', '\\1')"


def quarter_label_sql(col: str, sep: str = "Q") -> str:
    return f"(CAST(year({col}) AS VARCHAR) || '{sep}' || CAST(quarter({col}) AS VARCHAR))"
