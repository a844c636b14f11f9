SELECT l.order_id, item_no, strftime(returned_at, '%Y%m%d')::INT AS return_date_key,
    coalesce(strftime(purchased_at, '%Y%m%d')::INT, -1) AS purchase_date_key,
    c.customer_id, p.product_id, coalesce(return_reason, 'unknown') AS return_reason,
    net_amount AS refund_amount, (returned_at::DATE - delivered_at::DATE)::INT AS days_since_delivery
FROM ${current_lines} l
LEFT JOIN ${current_orders} o ON o.order_id = l.order_id
LEFT JOIN ${current_customers} c ON c.customer_id = o.customer_id
LEFT JOIN ${current_products} p ON p.product_id = l.product_id
WHERE returned_at IS NOT NULL
