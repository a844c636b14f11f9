WITH purchases AS (
    SELECT customer_id, net_amount, date_trunc('month', purchased_at) AS bought_in,
        min(date_trunc('month', purchased_at)) OVER (PARTITION BY customer_id) AS cohort
    FROM ${current_orders} LEFT JOIN ${current_lines} USING (order_id)
    WHERE customer_id IS NOT NULL AND purchased_at IS NOT NULL
), grid AS (
    SELECT cohort,
        unnest(generate_series(cohort, (SELECT max(bought_in) FROM purchases), INTERVAL 1 MONTH)) AS m
    FROM (SELECT DISTINCT cohort FROM purchases)
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, date_diff('month', cohort, m)::INT AS month_offset,
    count(DISTINCT customer_id) AS cohort_size,
    count(DISTINCT customer_id) FILTER (bought_in = m) AS active_customers,
    active_customers / cohort_size AS retention,
    coalesce(sum(net_amount) FILTER (bought_in <= m), 0) AS cumulative_revenue
FROM grid JOIN purchases USING (cohort)
GROUP BY cohort, m
