"""Registry of the batch and streaming jobs that can be run by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shopstrata.analytics import (
    assortment,
    attribution,
    audience,
    fulfilment,
    identity,
    products,
    retail,
    revenue,
    visits,
)
from shopstrata.bronze import clickstream
from shopstrata.gold import dimensions, facts, histories, mart, snapshots, validation
from shopstrata.landing import generator, retail_sheets, review_lines
from shopstrata.models import (
    clusters,
    delivery_time,
    demand,
    recommendations,
    repeat_purchase,
    sentiment,
    uplift,
)
from shopstrata.quality import arrivals, drift, payments, source_checks, volumes
from shopstrata.shop import Shop
from shopstrata.silver import tables as silver
from shopstrata.sketches import distinct_counts, hot_keys, order_values
from shopstrata.sources.lakehouse import Lakehouse
from shopstrata.streaming import ingest, orders, profiles, reviews, windows
from shopstrata.streaming.queries import Pace

BATCH_JOBS: dict[str, Callable[[SparkSession, str | Shop], DataFrame]] = {
    job.__name__: job
    for job in (
        generator.generate_clickstream_landing,
        retail_sheets.retail_sheet_export,
        review_lines.review_feed_cap,
        clickstream.bronze_preview,
        silver.build_silver_layer,
        silver.silver_clickstream,
        silver.silver_customers,
        silver.silver_products,
        silver.silver_sellers,
        silver.silver_orders,
        silver.silver_order_items,
        silver.silver_order_reviews,
        silver.silver_product_reviews,
        silver.silver_retail_lines,
        dimensions.build_gold_dimensions,
        dimensions.dim_date,
        dimensions.dim_geography,
        dimensions.dim_customer,
        dimensions.dim_product,
        dimensions.dim_seller,
        dimensions.dim_promotion,
        dimensions.dim_shipping_method,
        histories.dim_customer_history,
        histories.dim_product_price_history,
        facts.build_gold_facts,
        facts.fact_order_line,
        facts.fact_return,
        facts.fact_customer_activity,
        snapshots.fact_order_fulfilment,
        snapshots.fact_order_backlog,
        mart.mart_customer_360,
        validation.validate_mart,
        source_checks.dq_row_flags,
        source_checks.dq_rule_metrics,
        payments.dq_quarantine_payments,
        payments.payment_reconciliation,
        arrivals.clickstream_arrival_audit,
        drift.schema_drift_report,
        volumes.source_volume_anomalies,
        visits.session_summary,
        visits.session_funnel,
        visits.cart_abandonment,
        attribution.referrer_attribution,
        audience.rolling_active_users,
        audience.buyer_lifecycle,
        revenue.revenue_rollup,
        revenue.revenue_by_state_at_purchase,
        revenue.top_products_by_category,
        revenue.cohort_retention,
        fulfilment.return_rate_by_brand,
        fulfilment.seller_scorecard,
        fulfilment.delivery_by_distance,
        retail.retail_rfm_scores,
        retail.retail_return_matching,
        retail.retail_basket_pairs,
        retail.retail_frequent_itemsets,
        products.product_rating_summary,
        products.product_browse_rank,
        assortment.product_abc_classes,
        assortment.product_conversion,
        assortment.price_realization,
        identity.customer_identity_groups,
        distinct_counts.approx_active_users,
        distinct_counts.approx_audience_overlap,
        distinct_counts.approx_column_profile,
        hot_keys.approx_hot_keys,
        order_values.approx_order_value_quantiles,
        repeat_purchase.repeat_purchase_model,
        delivery_time.delivery_time_model,
        sentiment.review_sentiment_model,
        recommendations.product_recommendations,
        clusters.customer_clusters,
        demand.category_demand_forecast,
        uplift.promotion_uplift,
    )
}

STREAMS: dict[str, Callable[[Lakehouse, Pace], StreamingQuery]] = {
    "clickstream_ingest": ingest.start_clickstream_ingest,
    "review_routing": reviews.start_review_routing,
    "order_upsert": orders.start_order_upsert,
    "hourly_traffic": windows.start_hourly_traffic,
    "sessions": windows.start_sessions,
    "cart_conversions": windows.start_cart_conversions,
    "profiles": profiles.start_profiles,
}
