"""Wide tables loaded quarter by quarter equal those computed from all numbers at once."""

import pytest

from ledgerline.plans import statements, wide_updates
from ledgerline.session import new_run_dir
from ledgerline.tables import read_tables
from tests.bags import assert_same_bag
from tests.conftest import data_dir

FULL = {"wide_balance_sheet": statements.wide_balance_sheet, "wide_income_statement": statements.wide_income_statement,
        "wide_cash_flow": statements.wide_cash_flow}


def same_tables(spark, root, base):
    for name, job in FULL.items():
        assert_same_bag(list(map(tuple, spark.read.parquet(f"{root}/{name}").collect())), list(map(tuple, job(spark, base).collect())), label=name)


def test_any_order_and_repeated_loads(spark, small_dir):
    sub, num, pre, ticker = read_tables(spark, small_dir, "sub", "num", "pre", "ticker")
    quarters = sorted(r[0] for r in num.select("batch").distinct().collect())
    root = new_run_dir(spark, "test_wide_updates")
    # All but three quarters at once, the others one by one, backwards; one of them wrongly at first, one of them twice.
    late = [quarters[0], quarters[len(quarters) // 2], quarters[-1]]
    facts = statements.statement_facts(sub, num.filter(~num["batch"].isin(late)), pre, ticker)
    wide_updates.write_partitioned(wide_updates.partial_measures(facts), f"{root}/partial", ["batch"])
    wide_updates.update_quarter(sub, num.replace({"USD": "EUR"}, subset=["uom"]), pre, ticker, root, late[1])
    for quarter in (*late[::-1], late[0]):
        wide_updates.update_quarter(sub, num, pre, ticker, root, quarter)
    same_tables(spark, root, small_dir)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_changes(spark, duck_by_scale, scale):
    got = [tuple(r) for r in wide_updates.mart_changes(spark, data_dir(scale)).collect()]
    assert_same_bag(got, duck_by_scale(scale).sql(wide_updates.MART_CHANGES_SQL).fetchall(), digits=9, label=scale)
