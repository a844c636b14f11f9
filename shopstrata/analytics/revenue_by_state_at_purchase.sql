WITH located AS (
    SELECT purchased_at,
        (SELECT sum(net_amount) FROM ${current_lines} l WHERE l.order_id = o.order_id) AS revenue,
        coalesce((
            SELECT upper(nullif(trim(v.state_code, ' '), '')) FROM market_customers v
            WHERE v.customer_id = o.customer_id AND v.exported_at <= o.purchased_at
            ORDER BY v.exported_at DESC LIMIT 1), 'unknown') AS state_then,
        coalesce(c.state_code, 'unknown') AS state_now
    FROM ${current_orders} o LEFT JOIN ${current_customers} c ON c.customer_id = o.customer_id
    WHERE purchased_at IS NOT NULL
)
SELECT strftime(purchased_at, '%Y-%m') AS purchase_month, state_then AS state_code,
    count(*) AS order_count, coalesce(sum(revenue), 0) AS net_revenue,
    count(*) FILTER (state_then <> state_now) AS changed_orders
FROM located
GROUP BY ALL
