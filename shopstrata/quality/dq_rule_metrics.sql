WITH outcomes (rule_name, table_name, failures) AS (
    SELECT 'user_present', 'clickstream', list(user_id IS NULL) FROM clickstream
    UNION ALL SELECT 'event_unique', 'clickstream', list(copies > 1)
    FROM (SELECT count(*) OVER (PARTITION BY event_id) AS copies FROM clickstream)
    UNION ALL SELECT 'device_accepted', 'clickstream',
        list(device NOT IN ('mobile', 'desktop', 'tablet')) FROM clickstream
    UNION ALL SELECT 'zip_format', 'market_customers',
        list(NOT regexp_full_match(zip_prefix, '[0-9]{5}')) FROM market_customers
    UNION ALL SELECT 'customer_known', 'market_orders',
        list(customer_id NOT IN (SELECT customer_id FROM market_customers))
    FROM market_orders WHERE customer_id IS NOT NULL
    UNION ALL SELECT 'delivery_after_purchase', 'market_orders',
        list(delivered_at < purchased_at) FROM market_orders
    UNION ALL SELECT 'product_known', 'market_order_items',
        list(product_id NOT IN (SELECT product_id FROM market_products))
    FROM market_order_items WHERE product_id IS NOT NULL
    UNION ALL SELECT 'seller_known', 'market_order_items',
        list(seller_id NOT IN (SELECT seller_id FROM market_sellers))
    FROM market_order_items WHERE seller_id IS NOT NULL
    UNION ALL SELECT 'freight_range', 'market_order_items', list(freight < 0) FROM market_order_items
    UNION ALL SELECT 'score_range', 'market_reviews',
        list(score NOT BETWEEN 1 AND 5) FROM market_reviews
    UNION ALL SELECT 'order_known', 'market_reviews',
        list(order_id NOT IN (SELECT order_id FROM market_orders)) FROM market_reviews
)
SELECT rule_name, table_name, coalesce(list_count(failures), 0) AS checked_rows,
    coalesce(list_sum(failures::INT[]), 0)::BIGINT AS failed_rows,
    failed_rows / nullif(checked_rows, 0) AS failure_rate
FROM outcomes
