-- Each seller's latest export, with cleaned text.
SELECT * REPLACE (
    nullif(trim(seller_name, ' '), '') AS seller_name,
    nullif(trim(zip_prefix, ' '), '') AS zip_prefix,
    lower(nullif(trim(city, ' '), '')) AS city,
    upper(nullif(trim(state_code, ' '), '')) AS state_code)
FROM market_sellers
QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY exported_at DESC) = 1
