-- Each order's latest export, with cleaned text.
SELECT * REPLACE (
    lower(nullif(trim(order_status, ' '), '')) AS order_status,
    lower(nullif(trim(shipping_method, ' '), '')) AS shipping_method)
FROM market_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC) = 1
