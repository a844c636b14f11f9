WITH bought AS (
    SELECT DISTINCT customer_id, date_trunc('month', purchased_at) AS bought_in
    FROM ${current_orders} WHERE customer_id IS NOT NULL AND purchased_at IS NOT NULL
), months AS (
    SELECT unnest(generate_series(min(bought_in), max(bought_in), INTERVAL 1 MONTH)) AS m FROM bought
), standing AS (
    SELECT m, bool_or(bought_in = m) AS now, bool_or(bought_in < m) AS ever,
        bool_or(bought_in = m - INTERVAL 1 MONTH) AS lately
    FROM months, bought GROUP BY m, customer_id
)
SELECT strftime(m, '%Y-%m') AS purchase_month, count(*) FILTER (now) AS buyers,
    count(*) FILTER (now AND NOT ever) AS new_buyers,
    count(*) FILTER (now AND lately) AS retained_buyers,
    count(*) FILTER (now AND ever AND NOT lately) AS returning_buyers,
    count(*) FILTER (lately AND NOT now) AS lapsed_buyers
FROM standing
GROUP BY m
