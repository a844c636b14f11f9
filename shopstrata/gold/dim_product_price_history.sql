WITH changes AS (
    SELECT product_id, list_price::DECIMAL(18, 2) AS list_price, exported_at
    FROM (SELECT DISTINCT * FROM market_products) exports
    WINDOW history AS (PARTITION BY product_id ORDER BY exported_at)
    QUALIFY row_number() OVER history = 1
        OR exports.list_price IS DISTINCT FROM lag(exports.list_price) OVER history
)
SELECT product_id, (row_number() OVER history)::INT AS version_no, list_price,
    exported_at AS valid_from, lead(exported_at) OVER history AS valid_to,
    valid_to IS NULL AS is_current
FROM changes
WINDOW history AS (PARTITION BY product_id ORDER BY exported_at)
