WITH amounts AS (
    SELECT product_id, net_amount FROM ${current_lines} WHERE product_id IS NOT NULL
    UNION ALL SELECT product_id, NULL FROM market_products
), ranked AS (
    SELECT product_id, coalesce(sum(net_amount), 0) AS net_revenue, greatest(net_revenue, 0) AS earned,
        sum(earned) OVER () AS total, sum(earned) OVER (ORDER BY earned DESC, product_id) AS reached
    FROM amounts GROUP BY product_id
)
SELECT product_id, net_revenue, reached / nullif(total, 0) AS cumulative_share,
    CASE WHEN 100 * (reached - earned) < 80 * total THEN 'A'
        WHEN 100 * (reached - earned) < 95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
