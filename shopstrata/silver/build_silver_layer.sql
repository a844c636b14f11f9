WITH counts (silver_table, input_rows, rejected_rows, output_rows, flagged_rows) AS (
    SELECT 'silver_customers', (SELECT count(*) FROM market_customers), 0,
        count(*), count(nullif(dq_flags, '')) FROM ${silver_customers}
    UNION ALL SELECT 'silver_products', (SELECT count(*) FROM market_products), 0,
        count(*), count(nullif(dq_flags, '')) FROM ${silver_products}
    UNION ALL SELECT 'silver_sellers', (SELECT count(*) FROM market_sellers), 0,
        count(*), count(nullif(dq_flags, '')) FROM ${silver_sellers}
    UNION ALL SELECT 'silver_orders', (SELECT count(*) FROM market_orders), 0,
        count(*), count(nullif(dq_flags, '')) FROM ${silver_orders}
    UNION ALL SELECT 'silver_order_items', (SELECT count(*) FROM market_order_items), 0,
        count(*), count(nullif(dq_flags, '')) FROM ${silver_order_items}
    UNION ALL SELECT 'silver_order_reviews', (SELECT count(*) FROM market_reviews), 0,
        count(*), count(nullif(dq_flags, '')) FROM ${silver_order_reviews}
    UNION ALL SELECT 'silver_retail_lines', (SELECT count(*) FROM retail_lines), 0,
        count(*), count(nullif(dq_flags, '')) FROM ${silver_retail_lines}
    UNION ALL SELECT 'silver_product_reviews', (SELECT count(*) FROM review_feed),
        (SELECT count(*) FROM ${parsed_feed} WHERE doc IS NULL),
        count(*), count(nullif(dq_flags, '')) FROM ${silver_product_reviews}
    UNION ALL SELECT 'silver_clickstream', (SELECT count(*) FROM clickstream),
        (SELECT count(*) FROM clickstream ANTI JOIN ${usable_events} USING (event_id)),
        count(*), count(nullif(dq_flags, '')) FROM ${silver_clickstream}
)
SELECT silver_table, input_rows, rejected_rows,
    input_rows - rejected_rows - output_rows AS merged_rows, output_rows, flagged_rows
FROM counts
