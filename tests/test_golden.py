"""The golden quarter: a handful of filings whose expected results are worked out by hand."""

import datetime as dt

import pytest
from ledgerline.plans.explore import explore_facts_rows, explore_raw_rows, top_company_totals
from ledgerline.plans.statements import statement_facts, wide_balance_sheet_of

# Made-up filings; '-' marks an empty field.
SUB = """a-1;100;Acme Corp;10-K;20211231;20220215;2021;FY
a-2;100;Acme Corporation;10-Q;20210930;20211105;2021;Q3
b-1;20;Bolt, Inc.;10-K;20211231;20220301;2021;FY
c-1;3;Cove LLC;10-K;20211231;20220310;-;FY"""
NUM = """a-1;Assets;1000;USD
a-1;Assets;1000.0;USD
a-1;NetIncomeLoss;-50;USD
a-2;Assets;900;USD
a-2;Revenues;-;USD
b-1;Assets;400;USD
b-1;Revenues;abc;USD
b-1;Shares;7;shares
c-1;Assets;30;USD
z-9;Assets;5;USD"""
PRE = """a-1;Assets;BS
a-1;NetIncomeLoss;IS
a-1;NetIncomeLoss;CF
a-2;Assets;bs
b-1;Assets;BS
b-1;Revenues;IS
c-1;Assets;BS
c-1;Assets;EQ
z-9;Assets;BS"""


def _rows(text):
    return [tuple(None if f == "-" else f for f in line.split(";")) for line in text.splitlines()]


@pytest.fixture(scope="module")
def tables(spark):
    sub = spark.createDataFrame([(*r[:6], r[6], r[7], "2021q4") for r in _rows(SUB)],
                                "adsh string, cik string, name string, form string, period string, filed string, "
                                "fy string, fp string, batch string")
    num = spark.createDataFrame([(a, t, "v", None, "20211231", "0", u, v, None, "2021q4") for a, t, v, u in _rows(NUM)],
                                "adsh string, tag string, version string, coreg string, ddate string, qtrs string, "
                                "uom string, value string, footnote string, batch string")
    pre = spark.createDataFrame(_rows(PRE), "adsh string, tag string, stmt string")
    ticker = spark.createDataFrame([("acme", "100"), ("bolt", "20"), ("boltw", "20")], "ticker string, cik string")
    return sub, num, pre, ticker


def test_statement_facts(tables):
    facts = statement_facts(*tables).collect()
    bs = sorted(r.value for r in facts if r.stmt == "BS")
    assert bs == [5, 30, 400, 400, 900, 1000, 1000]
    orphan = [r for r in facts if r.value == 5][0]
    assert orphan.cik is None and orphan.filing_date is None and orphan.name is None
    assert [r.value for r in facts if r.stmt == "IS"] == [-50] and [r.value for r in facts if r.stmt == "CF"] == [-50]
    cove = [r for r in facts if r.cik == "3"][0]
    assert cove.fiscal_year is None and cove.filing_date == dt.date(2021, 12, 31)


def test_top_companies_and_count(tables):
    rows = explore_facts_rows(statement_facts(*tables), "BS", "2021Q4", "")
    top = [tuple(r) for r in top_company_totals(rows).collect()]
    assert top == [(1, "Acme Corp", 2000.0), (2, "Bolt, Inc.", 800.0), (3, "Cove LLC", 30.0)]
    assert rows.select("cik").distinct().dropna().count() == 3


def test_explore_raw_search_is_case_insensitive(tables):
    sub, num, _, _ = tables
    got = explore_raw_rows(sub, num, "2021Q4", "BOLT").collect()
    assert len(got) == 3 and {r.value for r in got} == {400.0, None, 7.0}


def test_wide_balance_sheet_ignores_join_repeats(tables):
    wide = {r.cik: r for r in wide_balance_sheet_of(statement_facts(*tables)).collect()}
    assert float(wide["20"].total_assets) == 400.0 and wide["20"].equity is None
    assert float(wide["100"].total_assets) == 1000.0


def test_wide_statement_aggregate_choice(tables):
    from ledgerline.plans.statements import BALANCE_SHEET_MEASURES, wide_statement
    from pyspark.sql import functions as F

    facts = statement_facts(*tables)
    summed = {r.cik: r for r in wide_statement(facts, "BS", F.col("filing_date"), "filing_date",
                                               BALANCE_SHEET_MEASURES, aggregate="sum").collect()}
    assert float(summed["20"].total_assets) == 800.0  # two tickers repeat the row
    with pytest.raises(ValueError):
        wide_statement(facts, "BS", F.col("filing_date"), "filing_date", BALANCE_SHEET_MEASURES, aggregate="median")
