"""Statement facts from bucketed tables: same rows, no shuffle below the joins of numbers, lines and filings."""

import re

import pytest
from pyspark.sql import functions as F

from ledgerline.plans.bucketed_filings import bucketed_statement_facts, facts_from_buckets, joins_within_buckets, store_in_buckets
from ledgerline.plans.statements import STATEMENT_FACTS_SQL
from ledgerline.session import new_run_dir
from ledgerline.tables import read_tables
from tests.bags import assert_same_bag
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_same_facts(spark, duck_by_scale, scale):
    got = [tuple(r) for r in bucketed_statement_facts(spark, data_dir(scale)).collect()]
    assert_same_bag(got, duck_by_scale(scale).sql(STATEMENT_FACTS_SQL).fetchall(), digits=9)


def test_only_the_ticker_join_shuffles_and_a_large_filing_is_spread(spark, small_dir):
    sub, num, pre, ticker = read_tables(spark, small_dir, "sub", "num", "pre", "ticker")
    largest = sub.agg(F.max("adsh")).first()[0]
    num = num.withColumn("adsh", F.when(F.xxhash64("tag", "value") % 3 == 0, largest).otherwise(F.col("adsh")))
    stored = store_in_buckets(sub, num, pre, new_run_dir(spark, "bucket-test"), buckets=8)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with joins_within_buckets(spark):
            plan = facts_from_buckets(*stored, ticker)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    shuffles = re.findall(r"Exchange (\w+\(\w+)#", plan)
    assert plan.count("SortMergeJoin") == 3 and plan.count("Exchange") == len(shuffles) == 2, plan
    assert set(shuffles) == {"hashpartitioning(cik", "hashpartitioning(_t_cik"}
    per_file = stored[1].groupBy(F.input_file_name()).count().agg(F.max("count"), F.sum("count")).first()
    assert per_file[0] < per_file[1] * 0.3
