SELECT l.order_id, item_no, coalesce(strftime(purchased_at, '%Y%m%d')::INT, -1) AS date_key,
    c.customer_id, p.product_id, s.seller_id, promotion_code, shipping_method, order_status,
    price AS gross_amount, discount AS discount_amount, net_amount, freight AS freight_amount
FROM ${current_lines} l
LEFT JOIN ${current_orders} o ON o.order_id = l.order_id
LEFT JOIN ${current_customers} c ON c.customer_id = o.customer_id
LEFT JOIN ${current_products} p ON p.product_id = l.product_id
LEFT JOIN ${current_sellers} s ON s.seller_id = l.seller_id
