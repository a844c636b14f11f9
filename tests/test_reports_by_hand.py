"""Tests for reports on small synthetic datasets with manually calculated expected results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from shopstrata.analytics.assortment import (
    price_realization,
    product_abc_classes,
    product_conversion,
)
from shopstrata.analytics.audience import buyer_lifecycle
from shopstrata.gold.histories import dim_product_price_history
from shopstrata.gold.snapshots import (
    OPEN_STATES,
    fact_order_backlog,
    fact_order_fulfilment,
)
from tests.comparison import sorted_rows
from tests.hand_made import write_fixture_tables


def day(day_of_month: int, month: int = 1) -> datetime:
    return datetime(2024, month, day_of_month, 12)


def make_order(order_id: int, status: str, export_day: int, **overrides) -> dict:
    record = {
        "order_id": order_id,
        "order_status": status,
        "exported_at": day(export_day),
    }
    return {**record, "purchased_at": day(1), **overrides}


def make_order_line(
    order_id: int, item_no: int, product_id: str, price: int, **overrides
) -> dict:
    key = {"order_id": order_id, "item_no": item_no, "exported_at": day(1)}
    return {**key, "product_id": product_id, "price": Decimal(price), **overrides}


def make_product(product_id: str, list_price: int, export_day: int = 1) -> dict:
    attributes = {"list_price": Decimal(list_price), "category_name": "casa"}
    return {"product_id": product_id, "exported_at": day(export_day), **attributes}


def get_daily_backlog_by_state(
    spark, folder, orders: list[dict], cancellations=()
) -> dict[str, str]:
    """Return each state's open order counts for the first six days, as one digit per day."""
    last_order = make_order(99, "delivered", 6, purchased_at=day(6))
    tables = write_fixture_tables(
        folder, market_orders=[*orders, last_order], order_cancellations=cancellations
    )
    rows = sorted_rows(fact_order_backlog(spark, tables))
    return {
        state: "".join(str(row[2]) for row in rows if row[1] == state)
        for state in OPEN_STATES
    }


def test_delivered_order_without_milestone_timestamps_leaves_backlog(spark, tmp_path):
    orders = [
        make_order(1, "shipped", 2),
        make_order(1, " Delivered", 5, promised_date=date(2024, 1, 2)),
    ]
    assert get_daily_backlog_by_state(spark, tmp_path, orders) == {
        "awaiting_approval": "100000",
        "awaiting_shipment": "000000",
        "in_transit": "011100",
        "overdue": "001100",
    }


def test_canceled_order_stays_in_backlog_until_cancellation(spark, tmp_path):
    orders = [
        make_order(1, "canceled", 4, approved_at=day(2)),
        make_order(2, "unavailable", 5),
        make_order(3, "shipped", 2, shipped_at=day(1)),
    ]
    cancellations = [
        {"order_id": order_id, "canceled_at": day(3)} for order_id in (2, 3)
    ]
    assert get_daily_backlog_by_state(spark, tmp_path, orders, cancellations) == {
        "awaiting_approval": "210000",
        "awaiting_shipment": "011000",
        "in_transit": "111111",
        "overdue": "000000",
    }


def test_fulfilment_measures_days_between_milestones(spark, tmp_path):
    milestones = {"approved_at": day(2), "shipped_at": day(4), "delivered_at": day(7)}
    tables = write_fixture_tables(
        tmp_path,
        market_orders=[
            make_order(1, "delivered", 8, promised_date=date(2024, 1, 9), **milestones)
        ],
        market_order_items=[
            make_order_line(1, 1, "a", 10),
            make_order_line(1, 2, "b", 5, returned_at=day(8)),
        ],
        market_reviews=[
            {
                "review_id": review_day,
                "order_id": 1,
                "score": score,
                "reviewed_at": day(review_day),
            }
            for review_day, score in ((8, 5), (9, 2), (10, 77))
        ],
    )
    assert sorted_rows(fact_order_fulfilment(spark, tables)) == [
        (1, 20240101, 20240107, None, "delivered", 1, 2, 3, -2, 2, 1, 15, 2)
    ]


def test_abc_classification_covers_every_product(spark, tmp_path):
    revenue = {"best": 85, "second": 10, "unlisted": 5, "loss": -3}
    tables = write_fixture_tables(
        tmp_path,
        market_products=[
            make_product(name, 1) for name in ("best", "second", "loss", "unsold")
        ],
        market_order_items=[
            make_order_line(1, i, *sale) for i, sale in enumerate(revenue.items())
        ],
    )
    assert sorted_rows(product_abc_classes(spark, tables)) == [
        ("best", 85, 0.85, "A"),
        ("loss", -3, 1, "C"),
        ("second", 10, 0.95, "B"),
        ("unlisted", 5, 1, "C"),
        ("unsold", 0, 1, "C"),
    ]


def test_price_realization_uses_point_in_time_list_price(spark, tmp_path):
    tables = write_fixture_tables(
        tmp_path,
        category_translation=[{"category_name": "casa", "category_english": "home"}],
        market_products=[
            make_product("a", 10, 2),
            make_product("a", 10, 3),
            make_product("a", 20, 5),
        ],
        market_orders=[
            make_order(n, "created", 9, purchased_at=day(n)) for n in (1, 4, 6)
        ],
        market_order_items=[
            make_order_line(1, 1, "a", 7),
            make_order_line(4, 1, "a", 9),
            make_order_line(6, 1, "a", 20, discount=Decimal(5)),
        ],
    )
    assert sorted_rows(dim_product_price_history(spark, tables)) == [
        ("a", 1, 10, day(2), day(5), False),
        ("a", 2, 20, day(5), None, True),
    ]
    assert sorted_rows(price_realization(spark, tables)) == [
        ("2024-01", "home", 2, 1, 30, 1, 5, 24, pytest.approx(0.8))
    ]


def test_buyers_are_classified_as_new_retained_returning_or_lapsed(spark, tmp_path):
    purchases = [
        ("ann", 1),
        ("ann", 1),
        ("ann", 2),
        ("bob", 1),
        ("bob", 4),
        ("cy", 4),
        (None, 2),
    ]
    orders = [
        make_order(
            order_id, "created", 1, customer_id=buyer, purchased_at=day(1, month)
        )
        for order_id, (buyer, month) in enumerate(purchases)
    ]
    tables = write_fixture_tables(tmp_path, market_orders=orders)
    assert sorted_rows(buyer_lifecycle(spark, tables)) == [
        ("2024-01", 2, 2, 0, 0, 0),
        ("2024-02", 1, 0, 1, 0, 1),
        ("2024-03", 0, 0, 0, 0, 1),
        ("2024-04", 2, 1, 0, 1, 0),
    ]


def test_conversion_counts_sessions_not_events(spark, tmp_path):
    sessions = {
        1: "page_view page_view add_to_cart purchase",
        2: "page_view",
        3: "add_to_cart",
        4: "page_view",
        5: "page_view",
    }
    events = [
        {
            "event_id": f"{day_no}-{index}",
            "event_type": event_type,
            "event_time": day(day_no).isoformat(),
        }
        | {"user_id": "ann", "product_id": "a"}
        for day_no, event_types in sessions.items()
        for index, event_type in enumerate(event_types.split())
    ]
    tables = write_fixture_tables(tmp_path, clickstream=events)
    assert sorted_rows(product_conversion(spark, tables)) == [("a", 4, 2, 1, 0.25, 0.5)]
