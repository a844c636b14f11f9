WITH addresses AS (
    SELECT DISTINCT customer_id, exported_at, {
        zip_prefix: nullif(trim(zip_prefix, ' '), ''),
        city: lower(nullif(trim(city, ' '), '')),
        state_code: upper(nullif(trim(state_code, ' '), ''))} AS address
    FROM market_customers
), moves AS (
    SELECT * FROM addresses
    QUALIFY address IS DISTINCT FROM lag(address) OVER (PARTITION BY customer_id ORDER BY exported_at)
)
SELECT customer_id, (row_number() OVER history)::INT AS version_no,
    address.zip_prefix, address.city, address.state_code, exported_at AS valid_from,
    lead(exported_at) OVER history AS valid_to, lead(exported_at) OVER history IS NULL AS is_current
FROM moves
WINDOW history AS (PARTITION BY customer_id ORDER BY exported_at)
