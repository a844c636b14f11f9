SELECT o.order_id, coalesce(strftime(purchased_at, '%Y%m%d')::INT, -1) AS purchase_date_key,
    coalesce(strftime(delivered_at, '%Y%m%d')::INT, -1) AS delivery_date_key,
    c.customer_id, order_status,
    (approved_at::DATE - purchased_at::DATE)::INT AS days_to_approve,
    (shipped_at::DATE - approved_at::DATE)::INT AS days_to_ship,
    (delivered_at::DATE - shipped_at::DATE)::INT AS days_in_transit,
    (delivered_at::DATE - promised_date)::INT AS days_past_promise,
    count(item_no) AS line_count, count(returned_at) AS return_count,
    coalesce(sum(net_amount), 0) AS net_amount, r.score AS review_score
FROM ${current_orders} o
LEFT JOIN ${current_customers} c ON c.customer_id = o.customer_id
LEFT JOIN ${current_lines} l ON l.order_id = o.order_id
LEFT JOIN (
    SELECT * FROM market_reviews WHERE score BETWEEN 1 AND 5
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY reviewed_at DESC NULLS LAST, review_id DESC) = 1
) r ON r.order_id = o.order_id
GROUP BY ALL
