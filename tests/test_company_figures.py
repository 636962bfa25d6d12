"""Jobs over a few filings whose results are worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerline.plans import company_figures, coverage, load_audit, statements

OPERATING_CASH = "NetCashProvidedByUsedInOperatingActivities"
YEAR_END, AUTUMN = dt.date(2020, 12, 31), dt.date(2021, 9, 30)

# Made-up filings; '-' marks an empty field.
TABLES = {
    "sub": ("adsh cik name form period filed fy fp", """a1;0007;Acme;10-K;20201231;20210301;2020;FY
a2;7;Acme;10-k/a;20201231;20210601;2020.0;FY
a3;7;Acme;10-Q;20210331;20210501;2021;Q1
b1;8;Bolt;20-F;2020;20210301;2020;FY
b2;8;Bolt;10-Q;20210930;20211005;2021;Q3"""),
    "num": ("adsh tag coreg ddate qtrs uom value batch", f"""a1;Assets;-;20201231;0;USD;100;2021q1
a2;Assets;-;20201231;0;USD;110.5;2021q1
a1;Assets;-;20201231;0;USD;n/a;2021q1
a3;Assets;-;20210331;0;USD;5;2021q1
a1;Revenues;-;20201231;4;USD;40;2021q1
a1;Revenues;-;20200930;3;USD;29;2021q1
a3;Revenues;-;20210331;1;USD;12;2021q1
a1;Revenues;Branch;20201231;4;USD;5;2021q1
a2;Revenues;-;20201231;4;EUR;39;2021q1
a1;{OPERATING_CASH};-;20201231;4;USD;8;2021q1
b1;Assets;-;20201231;0;USD;9;2021q1
b2;Assets;-;20210930;0;USD;10;2021q1
b2;Liabilities;-;20210930;0;USD;4;2021q1
b2;StockholdersEquity;-;20210930;0;USD;5;2021q1
z9;Assets;-;20201231;0;USD;1;2021q1"""),
    "pre": ("adsh report line stmt tag plabel negating", f"""a1;2;1;bs;Assets;Total assets;0
a1;2;1;bs;Assets;Total assets;0
a1;4;1;IS;Revenues;-;1
a1;4;2;IS;NetIncomeLoss;Net income;0
a1;6;1;CF;{OPERATING_CASH};Cash;0
a3;1;1;EQ;Assets;Assets;0
b2;2;1;BS;Assets;-;0
b2;2;2;BS;Liabilities;-;0
b2;2;3;BS;StockholdersEquity;-;0"""),
    "ticker": ("ticker cik", "acme;7\nacmew;007"),
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("filings"))
    for name, (columns, lines) in TABLES.items():
        rows = [tuple(None if f == "-" else f for f in line.split(";")) for line in lines.splitlines()]
        spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns.split())).write.parquet(f"{folder}/{name}.parquet")
    return lambda job: sorted((tuple(r) for r in job(spark, folder).collect()), key=repr)


def test_annual_fundamentals(run):
    assert run(company_figures.annual_fundamentals) == [
        ("7", 2020, Decimal("110.50"), None, None, Decimal("40.00"), None, None, Decimal("8.00"), None, None)]


def test_restated_numbers(run):
    assert run(company_figures.restated_numbers) == [
        ("7", "Assets", None, "20201231", "0", "USD", "a1", 100.0, "a2", 110.5, 2)]


def test_standalone_quarters(run):
    assert run(company_figures.standalone_quarters) == [
        ("7", "Revenues", "USD", YEAR_END, 11.0, True), ("7", "Revenues", "USD", dt.date(2021, 3, 31), 12.0, False)]


def test_presented_statements(run):
    acme = [r[3:] for r in run(company_figures.presented_statements) if r[:3] == ("a1", "7", "Acme")]
    assert acme == sorted([
        ("BS", 2, 1, "Assets", "Total assets", YEAR_END, 0, "USD", 100.0),
        ("IS", 4, 1, "Revenues", "Revenues", YEAR_END, 4, "USD", -40.0),
        ("IS", 4, 1, "Revenues", "Revenues", dt.date(2020, 9, 30), 3, "USD", -29.0),
        ("IS", 4, 2, "NetIncomeLoss", "Net income", None, None, None, None),
        ("CF", 6, 1, OPERATING_CASH, "Cash", YEAR_END, 4, "USD", 8.0)], key=repr)


def test_fact_load_audit(run):
    assert run(load_audit.fact_load_audit) == [
        ("2021q1", "loaded", 8, 15), ("2021q1", "no_filing", 1, 0), ("2021q1", "no_line", 4, 0),
        ("2021q1", "other_statement", 1, 0), ("2021q1", "unusable_value", 1, 0)]


def test_statement_facts_per_table(run):
    assert run(load_audit.statement_facts_per_table) == [
        ("balance_sheet", 7, 2, 1), ("cash_flow", 2, 1, 1), ("income_statement", 6, 1, 1)]


def test_wide_income_and_cash_flow(run):
    assert run(statements.wide_income_statement) == [("7", 2020, Decimal("40.00"), None, None)]
    assert run(statements.wide_cash_flow) == [("7", YEAR_END, Decimal("8.00"), None, None)]


def test_filing_coverage_gaps(run):
    assert run(coverage.filing_coverage_gaps) == [("8", dt.date(2021, 4, 1)), ("8", dt.date(2021, 7, 1))]
