"""Histories and comparisons over a few made-up filings whose results are worked out by hand."""

import datetime as dt
import random
import statistics

import pytest

from ledgerline.operators.ranking import group_medians, values_with_ranks
from ledgerline.plans import comparisons, histories


def table(spark, columns: str, lines: str):
    """Text columns from lines with ';' between fields; '-' marks NULL."""
    rows = [tuple(None if f == "-" else f for f in line.split(";")) for line in lines.splitlines()]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns.split()))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


NUMBERS = "adsh tag coreg ddate qtrs uom value batch"


def test_a_value_changed_and_changed_back_has_three_versions(spark):
    sub = table(spark, "adsh cik filed", "a1;007;20210101\na1;007;20210101\na2;7;20210201\na3;7;20210301\na4;7;20210301\na5;7;20210401\na6;7;-")
    num = table(spark, NUMBERS, "\n".join(f"{adsh};Assets;-;20201231;0;USD;{value};q" for adsh, value in [
        ("a1", "1000"), ("a2", "1000.0"), ("a3", "5"), ("a4", "7"), ("a5", "1000"), ("a6", "9"), ("a5", "n/a")]))
    figure = ("7", "Assets", None, "20201231", "0", "USD")
    assert rows(histories.figure_versions(sub, num)) == [
        (*figure, day("2021-01-01"), day("2021-03-01"), 1000.0, "a1"),
        (*figure, day("2021-03-01"), day("2021-04-01"), 7.0, "a4"),
        (*figure, day("2021-04-01"), None, 1000.0, "a5")]


def test_company_history_keeps_texts_that_a_later_filing_leaves_out(spark):
    sub = table(spark, "adsh cik filed name sic countryba stprba cityba", """a1;07;20210101;Acme;-;US;MA;-
a2;7;20210201; ACME ; ;US;-;-
a3;7;20210301;-;12;us;MA;-
a4;7;20210301;-;13;US;MA;-
a5;7;2021;Other;1;US;MA;-""")
    assert rows(histories.company_versions(sub)) == [
        ("7", day("2021-01-01"), day("2021-03-01"), "Acme", None, "US", "MA", None),
        ("7", day("2021-03-01"), None, "ACME", "13", "US", "MA", None)]


def test_trailing_year_is_reported_rolled_or_summed(spark):
    sub = table(spark, "adsh cik filed", "a1;7;20210101")
    figures = [("A", "20201231", 4, 100), ("A", "20200331", 1, 20), ("A", "20210331", 1, 26),
               ("B", "20200630", 1, 1), ("B", "20200930", 1, 2), ("B", "20201231", 1, 3), ("B", "20210331", 1, 4),
               ("C", "20210331", 1, 4), ("C", "20201230", 4, 4)]
    num = table(spark, NUMBERS, "\n".join(f"a1;{tag};-;{end};{k};USD;{value};q" for tag, end, k, value in figures))
    assert rows(histories.trailing_year(sub, num)) == [
        ("7", "A", "USD", day("2020-12-31"), 100.0, "reported"), ("7", "A", "USD", day("2021-03-31"), 106.0, "rolled"),
        ("7", "B", "USD", day("2021-03-31"), 10.0, "summed")]


def test_ranks_and_medians_over_bands_equal_plain_ones(spark):
    source = random.Random(5)
    groups = {g: [source.choice([0.0, -0.0, source.gauss(0, 10 ** source.randint(-9, 9)), float(source.randint(-3, 3))])
                  for _ in range(size)] for g, size in {"a": 1, "b": 2, "c": 401, "d": 400}.items()}
    df = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values] + [("a", None), (None, 1.0)], "g string, v double")
    ranked = values_with_ranks(df, ["g"], "v")
    got = {(r.g, r.v): (r["count"], r.above, r.size) for r in ranked.collect()}
    assert got == {(g, v): (values.count(v), sum(w > v for w in values), len(values)) for g, values in groups.items() for v in values}
    medians = {r.g: r["median"] for r in group_medians(ranked, ["g"], "v").collect()}
    assert medians == {g: pytest.approx(statistics.median(values)) for g, values in groups.items()}


def test_ratios_are_compared_within_the_industry(spark):
    years = spark.createDataFrame(
        [("1", 2020, 10.0, 1.0), ("1", 2021, 15.0, 3.0), ("2", 2020, 10.0, 1.0), ("3", 2020, 10.0, 4.0), ("4", 2020, 10.0, 9.0), ("5", 2020, 0.0, 1.0)],
        "cik string, fiscal_year int, revenue double, net_income double").selectExpr(
            "*", "null as equity", "null as total_liabilities", "null as total_assets")
    sub = table(spark, "adsh cik filed sic", "a;1;20200101;111\nb;2;20200101;9999\nc;2;20210101;0190\nd;2;20220101;x\ne;3;-;0100\nf;4;20200101;-")
    got = rows(comparisons.compared_with_industry(comparisons.ratios_by_year(years), comparisons.company_industries(sub)))
    assert got == [("1", 2020, "net_margin", 0.1, "01", 3, 2, 0.1), ("1", 2021, "net_margin", 0.2, "01", 1, 1, 0.2),
                   ("1", 2021, "revenue_growth", 0.5, "01", 1, 1, 0.5), ("2", 2020, "net_margin", 0.1, "01", 3, 2, 0.1),
                   ("3", 2020, "net_margin", 0.4, "01", 3, 1, 0.1), ("4", 2020, "net_margin", 0.9, None, None, None, None)]


def test_amounts_out_of_scale(spark):
    sub = table(spark, "adsh cik", "a1;7\na1;7\na2;07")
    amounts = [("a1", "A", "20201231", 5000), ("a1", "A", "20191231", -5000), ("a2", "A", "20211231", 5), ("a2", "A", "20181231", 0),
               ("a1", "B", "20201231", 5000), ("a2", "B", "20211231", 1), ("z", "A", "20201231", 1)]
    num = table(spark, NUMBERS, "\n".join(f"{adsh};{tag};-;{end};0;USD;{value};q" for adsh, tag, end, value in amounts))
    assert rows(comparisons.amounts_out_of_scale(sub, num)) == [("7", "a2", "A", "USD", "0", "20211231", 5.0, 5000.0, 0.001)]


def test_numbers_without_line_go_where_most_filings_show_their_element(spark):
    sub = table(spark, "adsh", "a1\na1")
    pre = table(spark, "adsh tag stmt", "x1;A;is\nx1;A;IS\nx1;A;IS\nx2;A;BS\nx3;A;BS\nx4;A;EQ\nx1;B;CF\nx2;B;IS\nx1;C;EQ\na1;D;BS")
    num = table(spark, f"{NUMBERS} version footnote", "\n".join(f"{adsh};{tag};-;20201231;0;USD;{value};q;v;-" for adsh, tag, value in [
        ("a1", "A", "1"), ("a1", "A", "1"), ("a1", "B", "2"), ("a1", "C", "3"), ("a1", "D", "4"), ("z", "A", "5"), ("a1", "A", "-5x")]))
    got = [(r.tag, r.value, r.stmt, r.filings, r.share and round(r.share, 3)) for r in comparisons.numbers_without_line(sub, num, pre).collect()]
    assert sorted(got, key=repr) == [("A", 1.0, "BS", 2, 0.667), ("A", 1.0, "BS", 2, 0.667), ("B", 2.0, "IS", 1, 0.5), ("C", 3.0, None, None, None)]
