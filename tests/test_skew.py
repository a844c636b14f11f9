"""Tests for hot key detection, hot key isolation and skewed joins."""

import pytest
from pyspark.sql import functions as F

from shopstrata.operators.joins import lookup_join, flag_key_exists
from shopstrata.operators.skew import (
    MIN_HOT_ROWS_SETTING,
    hot_key_test,
    apply_with_skew_handling,
)
from shopstrata.operators.versions import get_latest_records
from shopstrata.runtime import session_settings
from tests.comparison import sorted_rows


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_hot_key_rows_are_routed_to_split_path(spark, hot_key):
    df = spark.range(3000).selectExpr(f"IF(id % 3 = 0, {hot_key}, id) AS key")
    result_df = apply_with_skew_handling(
        df,
        ["key"],
        whole=lambda regular_df: regular_df.withColumn("is_split", F.lit(False)),
        split=lambda hot_df: hot_df.withColumn("is_split", F.lit(True)),
    )
    total_count, split_count, unsplit_hot_count = result_df.selectExpr(
        "count(*)",
        "count_if(is_split)",
        f"count_if(key <=> {hot_key} AND NOT is_split)",
    ).first()
    assert (total_count, unsplit_hot_count) == (3000, 0)
    assert 1000 <= split_count < 1100


def test_no_hot_keys_in_uniform_small_or_empty_input(spark):
    assert hot_key_test(spark.range(3000), ["id"]) is None
    assert hot_key_test(spark.range(0), ["id"]) is None
    with session_settings(spark, {MIN_HOT_ROWS_SETTING: 3000}):
        assert hot_key_test(spark.range(3000).selectExpr("1 AS key"), ["key"]) is None


def test_lookup_uses_aqe_skew_join_when_table_is_too_large_to_broadcast(spark):
    skewed_df = spark.range(60_000).selectExpr(
        "IF(id % 2 = 0, 1, id) AS key", "md5(string(id)) AS load"
    )
    versions_df = spark.range(60_000).selectExpr(
        "id AS key", "id AS value", "1 AS exported_at"
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with session_settings(spark, skew_join_conf):
        joined_df = lookup_join(
            skewed_df, get_latest_records(versions_df, "key"), "key"
        )
        totals_df = joined_df.selectExpr("count(value)", "max(load)")
        assert totals_df.collect()[0][0] == 60_000
    assert "skew=true" in totals_df._jdf.queryExecution().executedPlan().toString()


def test_null_keys_never_match_and_duplicate_parent_keys_add_no_rows(table):
    child_df = table("key int", [(1,), (2,), (None,)])
    parent_df = table("key int", [(1,), (1,), (None,)])
    flagged_df = flag_key_exists(child_df, parent_df, "key", "is_known")
    assert sorted_rows(flagged_df) == [(1, True), (2, False), (None, False)]
