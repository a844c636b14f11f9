"""Tests that models beat baselines on held-out data, avoid data leakage and handle edge cases."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import islice

import numpy as np
import pandas as pd
import pytest

from shopstrata.models.clusters import customer_clusters
from shopstrata.models.delivery_time import delivery_time_model
from shopstrata.models.demand import category_demand_forecast, forecast_units
from shopstrata.models.recommendations import product_recommendations
from shopstrata.models.repeat_purchase import repeat_purchase_model
from shopstrata.models.sentiment import review_sentiment_model
from shopstrata.models.uplift import estimate_uplift, promotion_uplift
from shopstrata.runtime import map_concurrently
from shopstrata.shop import FolderShop
from shopstrata.sql_specs import load_sql_specs
from tests.comparison import sql_rows

SQL_SPECS = load_sql_specs()


class ShopWithSalesCutoff(FolderShop):
    """A shop that only includes orders purchased before the given day of September 2024."""

    def __init__(self, folder, lake, day):
        super().__init__(folder, lake)
        self.day = day

    def orders(self):
        return (
            super()
            .orders()
            .where(f"purchased_at < TIMESTAMP_NTZ '2024-09-{self.day:02d}'")
        )


def run_job_on_sources(spark, job, *sources) -> list[pd.DataFrame]:
    def run_job(source):
        pdf = job(spark, source).toArrow().to_pandas()
        return pdf.sort_values(list(pdf.columns[:2]), ignore_index=True)

    return map_concurrently(spark, run_job, sources)


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    is_positive = labels.astype(bool)
    positives = is_positive.sum()
    negatives = (~is_positive).sum()
    return (scores.rank()[is_positive].mean() - (positives + 1) / 2) / negatives


@pytest.mark.parametrize(
    ("job", "column", "lowest", "highest"),
    [
        (repeat_purchase_model, "probability", 0, 1),
        (review_sentiment_model, "probability", 0, 1),
        (delivery_time_model, "predicted_days", 0.001, 366),
        (category_demand_forecast, "forecast_units", 0, 1000),
        (customer_clusters, "cluster_no", 1, 5),
        (promotion_uplift, "promoted_units", 1, 400),
    ],
)
def test_models_handle_edge_case_and_empty_tables(
    spark, awkward_tables, empty_tables, job, column, lowest, highest
):
    edge_case_pdf, empty_pdf = run_job_on_sources(
        spark, job, awkward_tables, empty_tables
    )
    assert len(edge_case_pdf) and edge_case_pdf[column].between(lowest, highest).all()
    assert empty_pdf.empty and list(empty_pdf.columns) == list(edge_case_pdf.columns)


def test_repeat_purchase_model_meets_auc_and_calibration_without_leakage(
    spark, lake, large_tables
):
    cutoff_shop = ShopWithSalesCutoff(large_tables, lake, day=1)
    result, cutoff_result = run_job_on_sources(
        spark, repeat_purchase_model, large_tables, cutoff_shop
    )
    assert area_under_roc(result.bought_again, result.probability) >= 0.68
    assert result.probability.mean() == pytest.approx(
        result.bought_again.mean(), abs=0.1
    )
    assert np.allclose(result.probability, cutoff_result.probability, rtol=1e-9)


def test_delivery_time_model_beats_median_baseline(spark, large_tables):
    ((median,),) = sql_rows(
        f"""SELECT median(epoch(delivered_at - purchased_at)) / 86400 FROM ({SQL_SPECS["current_orders"]})
            WHERE delivered_at > purchased_at AND delivered_at < '2024-09-01'""",
        large_tables,
    )
    (result,) = run_job_on_sources(spark, delivery_time_model, large_tables)
    mae = (result.predicted_days - result.actual_days).abs().mean()
    assert mae <= 0.9 * (median - result.actual_days).abs().mean()


def test_sentiment_model_detects_negative_reviews(spark, large_tables):
    predictions = run_job_on_sources(spark, review_sentiment_model, large_tables)[
        0
    ].dropna()
    assert area_under_roc(predictions.is_negative, predictions.probability) >= 0.75


def test_forecast_beats_seasonal_naive_baseline_without_leakage(
    spark, lake, large_tables
):
    last_week_units = Counter(
        sql_rows(
            f"""SELECT category, isodow(purchased_at) FROM ({SQL_SPECS["purchased_lines"]})
                WHERE purchased_at::DATE BETWEEN '2024-08-26' AND '2024-09-01'""",
            large_tables,
        )
    )
    cutoff_shop = ShopWithSalesCutoff(large_tables, lake, day=2)
    result, cutoff_result = run_job_on_sources(
        spark, category_demand_forecast, large_tables, cutoff_shop
    )
    category_days = zip(result.category, result.forecast_date)
    baseline = [
        last_week_units[category, day.isoweekday()] for category, day in category_days
    ]
    total_abs_error = (result.forecast_units - result.actual_units).abs().sum()
    assert total_abs_error <= 0.9 * (result.actual_units - baseline).abs().sum()
    assert set(result.groupby("category").size()) == {28}
    assert np.allclose(result.forecast_units, cutoff_result.forecast_units, rtol=1e-9)


def test_forecast_captures_linear_trend_and_weekly_seasonality(table):
    def get_units(day):
        return round(
            (1000 + (day - date(2023, 1, 1)).days) * (0.7 if day.weekday() >= 5 else 1)
        )

    start = date(2024, 6, 5)
    past_days = [start - timedelta(offset) for offset in range(1, 491)]
    history_df = table(
        "category string, day date, units bigint",
        [("a", d, get_units(d)) for d in past_days],
    )
    forecast = {
        day: units for _, day, units in forecast_units(history_df, start, 28).collect()
    }
    forecast_days = (start + timedelta(offset) for offset in range(28))
    assert forecast == {
        day: pytest.approx(get_units(day), rel=0.02) for day in forecast_days
    }


def test_clusters_are_compact_and_ordered_by_spend(spark, large_tables):
    (result,) = run_job_on_sources(spark, customer_clusters, large_tables)
    features = result[["recency_days", "frequency", "gross_spend"]].astype(float)
    log_features = np.log1p(features)
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(result.cluster_no).mean()
    sq_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert (
        features.gross_spend.groupby(result.cluster_no).mean().is_monotonic_increasing
    )
    assert (sq_distances.argmin(axis=1) + 1 == result.cluster_no).mean() >= 0.98
    assert sq_distances.min(axis=1).sum() <= 0.4 * (scaled_features**2).to_numpy().sum()


def split_visitor_products_at_cutoff(folder: str) -> tuple[dict, dict]:
    """Split each visitor's products into train and test sets at the recommender's cutoff date."""
    train_products = defaultdict(set)
    test_products = defaultdict(set)
    for user, product, is_before_cutoff in sql_rows(
        f"""SELECT DISTINCT user_id, product_id, event_at < '2024-10-01'
            FROM ({SQL_SPECS["usable_events"]}) WHERE product_id IS NOT NULL""",
        folder,
    ):
        (train_products if is_before_cutoff else test_products)[user].add(product)
    return train_products, test_products


def validate_recommendations(result: pd.DataFrame, seen: dict) -> dict:
    """Assert that recommendations are complete, unseen and ranked by score; return them by user."""
    candidates = set().union(*seen.values())
    recommendations = {
        user: set(products) for user, products in result.groupby("user_id").product_id
    }
    for user, products in seen.items():
        recommended = recommendations.get(user, set())
        assert recommended <= candidates and recommended.isdisjoint(products)
        assert len(recommended) == min(10, len(candidates) - len(products))
    assert (result.rank_no == result.groupby("user_id").cumcount() + 1).all()
    assert not (result.groupby("user_id").score.diff() > 0).any()
    return recommendations


def test_recommendations_beat_popularity_baseline(spark, large_tables):
    seen, held_out = split_visitor_products_at_cutoff(large_tables)
    recommendations = validate_recommendations(
        *run_job_on_sources(spark, product_recommendations, large_tables), seen
    )
    visitor_counts = Counter(
        product for products in seen.values() for product in products
    )
    ranked_products = sorted(
        visitor_counts, key=lambda product: (-visitor_counts[product], product)
    )

    def recommend_popular(user):
        return islice(
            (product for product in ranked_products if product not in seen[user]), 10
        )

    hits = sum(
        not held_out[user].isdisjoint(recommendations.get(user, ())) for user in seen
    )
    assert hits >= 1.2 * sum(
        not held_out[user].isdisjoint(recommend_popular(user)) for user in seen
    )


def test_recommendation_lists_are_full_unless_candidates_are_exhausted(
    spark, awkward_tables, empty_tables
):
    edge_case_pdf, empty_pdf = run_job_on_sources(
        spark, product_recommendations, awkward_tables, empty_tables
    )
    assert validate_recommendations(
        edge_case_pdf, split_visitor_products_at_cutoff(awkward_tables)[0]
    )
    assert empty_pdf.empty


def estimate_uplift_for_lines(table, lines: list[tuple], calendar_df=None) -> list:
    """Estimate uplift for single-line orders, each with a net amount of 10 and a discount of 1."""
    ddl = "order_id int, category string, purchased_at timestamp_ntz, promotion_code string"
    orders_df = table(ddl, [(order_id, *line) for order_id, line in enumerate(lines)])
    priced_df = orders_df.selectExpr("*", "10.0 AS net_amount", "1.0 AS discount")
    return estimate_uplift(priced_df, calendar_df).orderBy("promotion_code").collect()


def test_uplift_separates_injected_effect_from_seasonality(table):
    # Synthetic sales: every category sells 50% more during days 40 to 49. On top of that,
    # WORKS adds 30 toys a day, while IDLE only labels books that would have sold anyway.
    rng, lines = random.Random(4), []
    category_effects = [("toys", "WORKS", 30), ("books", "IDLE", 0)]
    category_effects += [(name, None, 0) for name in "abcdefgh"]
    for day in range(90):
        is_promo_day = 40 <= day < 50
        for category, code, extra_units in category_effects:
            mean = 60 + extra_units if is_promo_day else 40
            line = (
                category,
                datetime(2024, 1, 1) + timedelta(day),
                code if is_promo_day else None,
            )
            lines += [line] * round(rng.gauss(mean, math.sqrt(mean)))
    placebo, effective = estimate_uplift_for_lines(table, lines)
    assert (effective.verdict, placebo.verdict) == ("raised", "unclear")
    assert effective.extra_units == pytest.approx(
        300, abs=2 * effective.extra_units_error
    )
    assert effective.extra_revenue == pytest.approx(
        11 * effective.extra_units - effective.promoted_units
    )


def test_randomly_assigned_codes_show_no_uplift(table):
    # Synthetic sales with a peak. Each code is assigned to a few random lines over three weeks.
    rng, lines = random.Random(5), []
    for day in range(200):
        for _ in range(90 if 95 <= day < 110 else 40):
            code = f"WEEK{day // 7 + rng.randrange(3)}" if rng.random() < 0.15 else None
            category = str(int(rng.expovariate(0.1)))
            lines.append((category, datetime(2024, 1, 1) + timedelta(day), code))
    estimates = estimate_uplift_for_lines(table, lines)
    assert sum(row.verdict != "unclear" for row in estimates) <= 0.05 * len(estimates)
    extra_units, promoted_units = np.sum(
        [(row.extra_units, row.promoted_units) for row in estimates], 0
    )
    assert abs(extra_units) <= 0.1 * promoted_units


def make_doubled_sales() -> list[tuple]:
    """Generate sales where one promotion doubles volume (+400 units) from February 1 to 10."""
    baseline = [
        (name, datetime(2024, 1, 1) + timedelta(day))
        for day in range(70)
        for name in "abcd"
    ]
    promoted = [
        (*sale, "DOUBLE")
        for sale in baseline
        if sale[1].month == 2 and sale[1].day <= 10
    ]
    return ([(*sale, None) for sale in baseline] + promoted) * 10


@pytest.mark.parametrize("stray_days", [[], [2, 43, 55, 69]])
def test_uplift_detects_storewide_promotion_despite_out_of_period_redemptions(
    table, stray_days
):
    outliers = [
        ("a", datetime(2024, 1, 1) + timedelta(day), "DOUBLE") for day in stray_days
    ]
    (estimate,) = estimate_uplift_for_lines(table, make_doubled_sales() + outliers)
    assert (str(estimate.first_day), str(estimate.last_day)) == (
        "2024-02-01",
        "2024-02-10",
    )
    assert (estimate.verdict, estimate.extra_units) == (
        "raised",
        pytest.approx(400, rel=0.1),
    )


def test_promotion_calendar_overrides_inferred_period(table):
    start = datetime(2024, 1, 30).date()
    end = datetime(2024, 2, 5).date()
    ddl = "promotion_code string, first_day date, last_day date"
    (estimate,) = estimate_uplift_for_lines(
        table, make_doubled_sales(), table(ddl, [(" double", start, end)])
    )
    assert (estimate.first_day, estimate.last_day, estimate.promoted_units) == (
        start,
        end,
        200,
    )
