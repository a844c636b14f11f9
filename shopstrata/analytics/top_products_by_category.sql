WITH sales AS (
    SELECT strftime(purchased_at, '%Y') || '-Q' || quarter(purchased_at) AS purchase_quarter,
        category, product_id, count(*) AS units, sum(net_amount) AS net_revenue
    FROM ${purchased_lines}
    WHERE product_id IS NOT NULL AND net_amount IS NOT NULL
    GROUP BY ALL
)
SELECT purchase_quarter, category,
    (row_number() OVER (peers ORDER BY net_revenue DESC, product_id))::INT AS rank_no,
    product_id, units, net_revenue,
    CASE WHEN sum(net_revenue) OVER peers > 0
        THEN net_revenue::DOUBLE / sum(net_revenue) OVER peers END AS revenue_share
FROM sales
WINDOW peers AS (PARTITION BY purchase_quarter, category)
QUALIFY rank_no <= 5
