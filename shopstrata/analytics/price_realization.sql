WITH valued AS (
    SELECT purchased_at, coalesce(p.category, 'unknown') AS category, price, discount, (
        SELECT v.list_price FROM market_products v
        WHERE v.product_id = l.product_id AND v.exported_at <= purchased_at
        ORDER BY v.exported_at DESC LIMIT 1) AS listed
    FROM ${current_lines} l
    JOIN ${current_orders} o ON o.order_id = l.order_id
    LEFT JOIN ${current_products} p ON p.product_id = l.product_id
    WHERE purchased_at IS NOT NULL AND price IS NOT NULL
)
SELECT strftime(purchased_at, '%Y-%m') AS purchase_month, category,
    count(*) FILTER (listed > 0) AS listed_lines, count(*) - listed_lines AS unlisted_lines,
    coalesce(sum(listed) FILTER (listed > 0), 0) AS list_value,
    coalesce(sum(listed - price) FILTER (listed > 0), 0) AS markdowns,
    coalesce(sum(discount) FILTER (listed > 0), 0) AS discounts,
    list_value - markdowns - discounts AS net_revenue,
    net_revenue / nullif(list_value, 0) AS realized_share
FROM valued
GROUP BY purchase_month, category
