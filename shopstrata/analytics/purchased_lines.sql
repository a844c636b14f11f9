-- The current lines of orders with a purchase time, with their product's category.
SELECT order_id, customer_id, purchased_at, product_id, seller_id, promotion_code, net_amount,
    coalesce(category, 'unknown') AS category
FROM ${current_lines}
JOIN ${current_orders} USING (order_id)
LEFT JOIN ${current_products} USING (product_id)
WHERE purchased_at IS NOT NULL
