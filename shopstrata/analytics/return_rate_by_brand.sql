WITH lines AS (
    SELECT coalesce(brand, 'unknown') AS brand, returned_at, net_amount,
        CASE WHEN returned_at IS NOT NULL THEN return_reason END AS reason
    FROM ${current_lines} LEFT JOIN ${current_products} USING (product_id)
)
SELECT brand, count(*) AS line_count, count(returned_at) AS return_count,
    return_count / line_count AS return_rate,
    coalesce(sum(net_amount) FILTER (returned_at IS NOT NULL), 0) AS refund_total,
    first(reason ORDER BY reason_rows DESC, reason) AS top_reason
FROM (SELECT *, count(reason) OVER (PARTITION BY brand, reason) AS reason_rows FROM lines)
GROUP BY brand
