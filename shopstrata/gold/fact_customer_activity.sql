WITH browsing AS (
    SELECT user_id AS customer_id, event_at::DATE AS activity_date, count(*) AS event_count,
        count(*) FILTER (event_type = 'page_view') AS page_views,
        count(*) FILTER (event_type = 'add_to_cart') AS cart_adds,
        count(*) FILTER (event_type = 'checkout') AS checkouts,
        count(*) FILTER (event_type = 'purchase') AS web_purchases,
        count(*) FILTER (event_index = 1) AS sessions_started
    FROM ${sessionized_events}
    GROUP BY ALL
), buying AS (
    SELECT customer_id, purchased_at::DATE AS activity_date,
        count(DISTINCT order_id) AS order_count, sum(net_amount) AS net_spend
    FROM ${current_orders} LEFT JOIN ${current_lines} USING (order_id)
    WHERE customer_id IS NOT NULL AND purchased_at IS NOT NULL
    GROUP BY ALL
)
SELECT customer_id, activity_date,
    customer_id IN (SELECT customer_id FROM market_customers) AS known_customer,
    coalesce(COLUMNS(* EXCLUDE (customer_id, activity_date)), 0)
FROM browsing FULL JOIN buying USING (customer_id, activity_date)
