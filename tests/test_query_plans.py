"""Regression tests for the query plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from shopstrata.analytics.visits import summarize_sessions
from shopstrata.gold import facts, mart, validation
from shopstrata.operators import skew
from shopstrata.operators.ranking import top_k
from shopstrata.runtime import session_settings
from shopstrata.shop import FolderShop
from tests.comparison import sorted_rows


@pytest.fixture
def shop(lake, sample_tables):
    return FolderShop(sample_tables, lake)


@pytest.fixture
def plan_of(capsys):
    def get_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


def extract_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def columns_read(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: (.*)", plan)
    ]


def test_session_aggregation_uses_one_shuffle_without_skew(shop, plan_of):
    plan = plan_of(
        shop.over_sessions(summarize_sessions, "event_type", "product_id", "device")
    )
    assert extract_plan_operators(plan).count("Exchange") == 1
    assert "PushedFilters: [IsNotNull(user_id)]" in plan
    assert columns_read(plan)[0].isdisjoint({"referrer", "session_id", "received_at"})


def test_hot_key_detection_reads_only_key_and_events_are_scanned_once(
    shop, plan_of, monkeypatch
):
    detection_plans = []

    def fake_hot_key_test(df, keys):
        detection_plans.append(plan_of(df))
        return F.col("user_id") == "user_1"

    monkeypatch.setattr(skew, "hot_key_test", fake_hot_key_test)
    plan = plan_of(facts.activity_rows(shop))
    assert list(map(columns_read, detection_plans)) == [[{"user_id"}]]
    assert sum("event_time" in columns for columns in columns_read(plan)) == 1


def test_mart_scans_orders_once(shop, plan_of, monkeypatch):
    plans = []
    original_checkpointed = mart.checkpointed

    def checkpointed_spy(df):
        plans.append(plan_of(df))
        return original_checkpointed(df)

    monkeypatch.setattr(mart, "checkpointed", checkpointed_spy)
    plans.append(plan_of(mart.compute_customer_measures(shop)))
    scans = [columns for plan in plans for columns in columns_read(plan)]
    assert sum({"order_id", "customer_id"} <= columns for columns in scans) == 1


def test_cleansing_prunes_unused_columns(shop, plan_of):
    plan = plan_of(shop.products().select("product_id", "brand"))
    assert columns_read(plan) == [{"product_id", "brand", "exported_at"}]
    assert "partial_max_by" in plan


def test_top_k_applies_group_limit_before_shuffle(shop, plan_of):
    top_priced_df = top_k(
        shop.raw("market_order_items"), ["seller_id"], [F.desc("price")], 3
    )
    operators = extract_plan_operators(plan_of(top_priced_df))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


@pytest.mark.parametrize("fact", facts.FACTS, ids=lambda fact: fact.table)
def test_facts_avoid_forced_broadcasts_and_python_udfs(spark, shop, plan_of, fact):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = plan_of(fact.rows(shop))
    assert not re.search("Broadcast|Cartesian|SinglePartition|Python", plan)


@pytest.mark.parametrize("fact", facts.FACTS, ids=lambda fact: fact.table)
def test_facts_rebalance_by_month_without_shuffling_surrogate_keys(shop, plan_of, fact):
    fact_df = fact.rows(shop)
    rebalanced_df = fact.by_month(fact_df)
    (shuffle_input,) = re.findall(
        r"Exchange\nInput (.*)\nArguments: .*REBALANCE", plan_of(rebalanced_df)
    )
    assert not re.search(
        "(customer|product|seller|promotion|shipping)_key", shuffle_input
    )
    assert sorted_rows(rebalanced_df) == sorted_rows(fact_df)


def test_foreign_key_check_joins_only_on_keys_with_orphans(table, plan_of):
    lines_df = table("sound int, broken int", [(1, 1), (1, 2), (1, 2), (1, None)])
    dimensions = {key: table(f"{key} int", [(1,), (1,)]) for key in lines_df.columns}
    flagged_df = validation._with_foreign_key_flags(lines_df, dimensions)
    assert (
        sum(op.endswith("Join") for op in extract_plan_operators(plan_of(flagged_df)))
        == 1
    )
    assert sorted_rows(flagged_df.drop("sound")) == [
        (1, True, True),
        (2, True, False),
        (2, True, False),
        (None, True, False),
    ]


def test_fact_month_filter_prunes_partitions(shop, plan_of):
    plan = plan_of(
        facts.write_fact(shop, facts.RETURN).filter("fact_month = '2024-03'")
    )
    assert re.search(r"PartitionFilters: .*fact_month#\d+ = 2024-03", plan)
