WITH lines AS (
    SELECT customer_id, order_id, purchased_at, returned_at, net_amount, brand
    FROM ${current_orders}
    LEFT JOIN ${current_lines} USING (order_id)
    LEFT JOIN ${current_products} USING (product_id)
), buying AS (
    SELECT customer_id, count(DISTINCT order_id) AS order_count, count(returned_at) AS return_count,
        sum(net_amount) AS net_spend,
        ((SELECT max(purchased_at) FROM lines)::DATE - max(purchased_at)::DATE)::INT AS recency_days
    FROM lines
    GROUP BY customer_id
), brands AS (
    SELECT customer_id, brand FROM lines WHERE brand IS NOT NULL
    GROUP BY customer_id, brand
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, brand) = 1
), browsing AS (
    SELECT user_id AS customer_id, max(session_seq) AS session_count, max(event_at) AS last_event_at
    FROM ${sessionized_events}
    GROUP BY ALL
), measures AS (
    SELECT customer_id, state_code, coalesce(order_count, 0) AS order_count,
        coalesce(return_count, 0) AS return_count, coalesce(net_spend, 0) AS net_spend,
        brand AS favourite_brand, recency_days, coalesce(session_count, 0) AS session_count,
        last_event_at
    FROM ${current_customers}
    LEFT JOIN buying USING (customer_id)
    LEFT JOIN brands USING (customer_id)
    LEFT JOIN browsing USING (customer_id)
), scores AS (
    -- A value lies above the k-th cut exactly if at least k fifths of all values lie below it.
    SELECT customer_id,
        (5 - (rank() OVER (ORDER BY recency_days) - 1) * 5 // count(*) OVER ())::INT AS r_score,
        (1 + (rank() OVER (ORDER BY order_count) - 1) * 5 // count(*) OVER ())::INT AS f_score,
        (1 + (rank() OVER (ORDER BY net_spend) - 1) * 5 // count(*) OVER ())::INT AS m_score
    FROM measures
    WHERE recency_days IS NOT NULL
)
SELECT *,
    CASE WHEN r_score IS NULL THEN 'prospect' WHEN r_score <= 2 THEN 'lapsed'
        WHEN f_score >= 4 THEN 'loyal' ELSE 'active' END AS segment
FROM measures LEFT JOIN scores USING (customer_id)
