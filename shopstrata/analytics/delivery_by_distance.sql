WITH places AS MATERIALIZED ${dim_geography},
lines AS (
    SELECT shipping_method, freight, delivered_at::DATE - purchased_at::DATE AS took,
        delivered_at::DATE > promised_date AS is_late,
        sin(radians(a.lat)) * sin(radians(b.lat))
            + cos(radians(a.lat)) * cos(radians(b.lat)) * cos(radians(a.lng - b.lng)) AS cosine
    FROM ${current_lines} l
    JOIN ${current_orders} o ON o.order_id = l.order_id
    LEFT JOIN ${current_sellers} s ON s.seller_id = l.seller_id
    LEFT JOIN ${current_customers} c ON c.customer_id = o.customer_id
    LEFT JOIN places a ON a.zip_prefix = s.zip_prefix
    LEFT JOIN places b ON b.zip_prefix = c.zip_prefix
    WHERE delivered_at >= purchased_at
)
SELECT coalesce(shipping_method, 'unknown') AS shipping_method,
    CASE WHEN cosine IS NULL THEN 'unknown' WHEN cosine > cos(100 / 6371) THEN 'local'
        WHEN cosine > cos(1000 / 6371) THEN 'regional' ELSE 'far' END AS distance_band,
    count(*) AS line_count, list(took ORDER BY took)[(count(*) + 1) // 2]::INT AS median_days,
    count(*) FILTER (is_late) AS late_lines, avg(freight)::DOUBLE AS mean_freight
FROM lines
GROUP BY 1, 2
