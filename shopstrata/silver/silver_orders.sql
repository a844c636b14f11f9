WITH payments AS (
    SELECT order_id, sum(amount) AS paid FROM (SELECT DISTINCT * FROM market_payments) GROUP BY ALL
)
SELECT order_id, customer_id, order_status, shipping_method, purchased_at, delivered_at,
    (delivered_at::DATE - purchased_at::DATE)::INT AS delivery_days,
    delivered_at::DATE > promised_date AS is_late,
    coalesce(paid, 0)::DECIMAL(38, 2) AS paid_total,
    concat_ws(',',
        CASE WHEN customer_id IN (SELECT customer_id FROM market_customers) THEN NULL
            ELSE 'unknown_customer' END,
        CASE WHEN coalesce(order_status, '') NOT IN
            ('created', 'approved', 'shipped', 'delivered', 'canceled', 'unavailable')
            THEN 'bad_status' END,
        CASE WHEN purchased_at IS NULL THEN 'missing_purchase_time' END,
        CASE WHEN delivered_at < purchased_at THEN 'delivered_before_purchase' END,
        CASE WHEN coalesce(paid, 0) <= 0 THEN 'bad_total' END) AS dq_flags
FROM ${current_orders} LEFT JOIN payments USING (order_id)
