WITH selling AS (
    SELECT seller_id, count(order_id) AS line_count, count(returned_at) AS return_count,
        coalesce(sum(net_amount), 0) AS net_revenue
    FROM ${current_sellers} LEFT JOIN ${current_lines} USING (seller_id)
    GROUP BY ALL
), seller_orders AS (
    SELECT DISTINCT seller_id, order_id, delivered_at::DATE > promised_date AS is_late
    FROM ${current_lines} JOIN ${current_orders} USING (order_id)
), delivering AS (
    SELECT seller_id, count(*) AS order_count, avg(is_late::INT) AS late_rate
    FROM seller_orders
    GROUP BY ALL
), marks AS (
    SELECT seller_id, avg(score) AS mean_score
    FROM seller_orders JOIN (SELECT DISTINCT * FROM market_reviews) USING (order_id)
    WHERE score BETWEEN 1 AND 5
    GROUP BY ALL
)
SELECT * REPLACE (coalesce(order_count, 0) AS order_count)
FROM selling LEFT JOIN delivering USING (seller_id) LEFT JOIN marks USING (seller_id)
