SELECT left(sha256(product_id), 32) AS product_key, product_id, product_name, brand, category,
    list_price,
    CASE WHEN coalesce(list_price, 0) <= 0 THEN 'unknown' WHEN list_price < 25 THEN 'budget'
        WHEN list_price < 100 THEN 'standard' ELSE 'premium' END AS price_band,
    CASE WHEN coalesce(weight_g, 0) <= 0 THEN 'unknown' WHEN weight_g < 500 THEN 'light'
        WHEN weight_g < 5000 THEN 'medium' ELSE 'heavy' END AS weight_band
FROM ${current_products}
UNION ALL BY NAME SELECT '-1' AS product_key
