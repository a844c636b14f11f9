WITH checked AS (
    SELECT order_id, item_no, exported_at, [
        CASE WHEN product_id IS NULL THEN 'product_present' END,
        CASE WHEN count(*) OVER (PARTITION BY order_id, item_no, exported_at) > 1
            THEN 'row_unique' END,
        CASE WHEN price NOT BETWEEN 0.01 AND 10000 THEN 'price_range' END,
        CASE WHEN return_reason NOT IN
            ('damaged', 'wrong size', 'not as described', 'changed mind', 'came too late')
            THEN 'reason_accepted' END,
        CASE WHEN NOT regexp_full_match(promotion_code, '[A-Z]+[0-9]+') THEN 'code_format' END,
        CASE WHEN order_id NOT IN (SELECT order_id FROM market_orders) THEN 'order_known' END,
        CASE WHEN discount > price THEN 'discount_within_price' END] AS failures
    FROM market_order_items
)
SELECT order_id, item_no, exported_at,
    coalesce(list_aggregate(failures, 'string_agg', ','), '') AS dq_flags,
    list_count(failures)::INT AS failed_count
FROM checked
