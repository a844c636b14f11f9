WITH first_shown AS (
    SELECT order_id, lower(trim(order_status, ' ')) AS status, min(exported_at) AS shown_at
    FROM market_orders GROUP BY ALL
), shown AS (
    SELECT order_id, min(shown_at) FILTER (status = 'approved') AS approved,
        min(shown_at) FILTER (status = 'shipped') AS shipped,
        min(shown_at) FILTER (status = 'delivered') AS delivered,
        min(shown_at) FILTER (status IN ('canceled', 'unavailable')) AS canceled
    FROM first_shown GROUP BY order_id
), orders AS (
    SELECT purchased_at, promised_date, coalesce(approved_at, approved) AS approved_at,
        coalesce(shipped_at, shipped) AS shipped_at, coalesce(delivered_at, delivered) AS delivered_at,
        CASE WHEN order_status IN ('canceled', 'unavailable') THEN least(canceled, (
            SELECT min(canceled_at) FROM order_cancellations notice
            WHERE notice.order_id = own.order_id AND canceled_at >= purchased_at)) END AS canceled_at
    FROM ${current_orders} own JOIN shown USING (order_id)
    WHERE purchased_at IS NOT NULL
), days AS (
    SELECT unnest(generate_series(min(purchased_at::DATE), max(purchased_at::DATE), INTERVAL 1 DAY))::DATE AS day
    FROM orders
), judged AS (
    SELECT day, promised_date < day AS is_past_promise,
        CASE WHEN purchased_at::DATE > day OR delivered_at::DATE <= day OR canceled_at::DATE <= day THEN NULL
            WHEN shipped_at::DATE <= day THEN 'in_transit'
            WHEN approved_at::DATE <= day THEN 'awaiting_shipment'
            ELSE 'awaiting_approval' END AS stage
    FROM days, orders
)
SELECT strftime(day, '%Y%m%d')::INT AS date_key, state,
    count(stage) FILTER (stage = state OR (state = 'overdue' AND is_past_promise)) AS open_orders
FROM judged, unnest(['awaiting_approval', 'awaiting_shipment', 'in_transit', 'overdue']) states(state)
GROUP BY ALL
