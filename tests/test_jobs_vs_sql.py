"""Every job that has expected-result SQL returns the same bag of rows as DuckDB on the same tables."""

import pytest

from ledgerline.functions import name_matches
from ledgerline.plans import (
     explore,
    
)
from ledgerline.streaming import auto_ingest
from tests.bags import assert_same_bag


def test_explore_json_matches_flat_sql(spark, duck, mid_dir):
    rows = explore.explore_json(spark, mid_dir).collect()
    got = [(r.company_name, r.cik, r.filing_date, r.financial_data.tag, r.financial_data.value,
            r.financial_data.unit, r.period) for r in rows]
    assert_same_bag(got, duck.sql(explore.EXPLORE_JSON_FLAT_SQL).fetchall(), digits=9, label="explore_json")


def test_search_text_empty_matches_null_names(spark):
    names = spark.createDataFrame([(None,), ("Bar Inc",), ("Foo",)], "name string")
    assert names.filter(name_matches(names["name"], "")).count() == 3
    assert [r["name"] for r in names.filter(name_matches(names["name"], "AR")).collect()] == ["Bar Inc"]
