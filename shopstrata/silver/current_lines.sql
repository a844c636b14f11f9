-- Each order line's latest export, with cleaned text and its net amount.
SELECT * REPLACE (
        price::DECIMAL(18, 2) AS price,
        freight::DECIMAL(18, 2) AS freight,
        coalesce(discount, 0)::DECIMAL(18, 2) AS discount,
        upper(nullif(trim(promotion_code, ' '), '')) AS promotion_code,
        lower(nullif(trim(return_reason, ' '), '')) AS return_reason),
    (price - coalesce(discount, 0))::DECIMAL(18, 2) AS net_amount
FROM market_order_items
QUALIFY row_number() OVER (PARTITION BY order_id, item_no ORDER BY exported_at DESC) = 1
