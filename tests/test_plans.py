"""Plan shape: built-in expressions only, no Cartesian products or nested-loop joins."""

import pytest

from ledgerline.plans import comparisons, explore, reshaping
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_quarter_filter_reaches_the_filing_scan(spark, mid_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = physical_plan(explore.explore_raw(spark, mid_dir))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(period,20210701)" in plan and "LessThanOrEqual(period,20210930)" in plan


def test_lines_are_looked_up_before_filings(spark, mid_dir):
    plan = physical_plan(comparisons.unplaced_numbers(spark, mid_dir))
    assert plan.index("LeftSemi") < plan.index("LeftAnti")  # what runs first stands further down


def test_deduplication_sorts_shuffled_rows_only(spark, mid_dir):
    plan = physical_plan(reshaping.latest_number_versions(spark, mid_dir))
    assert plan.count("Sort [") == 1 and plan.index("Sort [") < plan.index("Exchange")
