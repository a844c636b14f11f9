-- Each customer's latest export, with cleaned text.
SELECT * REPLACE (
    lower(nullif(trim(email, ' '), '')) AS email,
    nullif(trim(zip_prefix, ' '), '') AS zip_prefix,
    lower(nullif(trim(city, ' '), '')) AS city,
    upper(nullif(trim(state_code, ' '), '')) AS state_code)
FROM market_customers
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY exported_at DESC) = 1
