-- Each product's latest export, with cleaned text and its English category.
SELECT * REPLACE (
        nullif(trim(product_name, ' '), '') AS product_name,
        lower(nullif(trim(brand, ' '), '')) AS brand,
        list_price::DECIMAL(18, 2) AS list_price),
    coalesce(category_english, 'unknown') AS category
FROM market_products LEFT JOIN category_translation USING (category_name)
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY exported_at DESC) = 1
