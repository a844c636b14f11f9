SELECT order_id, item_no, product_id, seller_id, price, freight, discount, net_amount,
    promotion_code, returned_at, return_reason,
    concat_ws(',',
        CASE WHEN order_id NOT IN (SELECT order_id FROM market_orders) THEN 'unknown_order' END,
        CASE WHEN coalesce(price, 0) <= 0 THEN 'bad_price' END,
        CASE WHEN coalesce(freight, -1) < 0 THEN 'bad_freight' END,
        CASE WHEN discount < 0 OR (discount > 0 AND discount > price) THEN 'bad_discount' END
    ) AS dq_flags
FROM ${current_lines}
