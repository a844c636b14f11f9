WITH lines AS (
    SELECT strftime(purchased_at, '%Y-%m') AS m, category AS c, coalesce(state_code, 'unknown') AS s,
        order_id, customer_id, net_amount
    FROM ${purchased_lines} LEFT JOIN ${current_customers} USING (customer_id)
)
SELECT (3 - grouping(m) - grouping(c) - grouping(s))::INT AS level_no,
    coalesce(m, 'all') AS purchase_month, coalesce(c, 'all') AS category,
    coalesce(s, 'all') AS state_code, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
    count(DISTINCT customer_id) AS buyer_count, coalesce(sum(net_amount), 0) AS net_revenue
FROM lines
GROUP BY ROLLUP (m, c, s)
HAVING count(*) > 0
