SELECT left(sha256(customer_id), 32) AS customer_key, customer_id, email, city, state_code,
    CASE WHEN zip_prefix IN (SELECT zip_prefix FROM market_geolocation)
        THEN zip_prefix END AS geography_zip,
    first_seen_at
FROM ${current_customers}
JOIN (SELECT customer_id, min(exported_at) AS first_seen_at FROM market_customers GROUP BY ALL)
    USING (customer_id)
UNION ALL BY NAME SELECT '-1' AS customer_key
