WITH facts (fact_table, fact_date, amount) AS (
    SELECT 'fact_order_line', strptime(nullif(date_key, -1)::VARCHAR, '%Y%m%d'), net_amount
    FROM ${fact_order_line}
    UNION ALL SELECT 'fact_return', strptime(return_date_key::VARCHAR, '%Y%m%d'), refund_amount
    FROM ${fact_return}
    UNION ALL SELECT 'fact_customer_activity', activity_date, net_spend
    FROM ${fact_customer_activity}
)
SELECT fact_table, coalesce(strftime(fact_date, '%Y-%m'), 'unknown') AS fact_month,
    count(*) AS row_count, coalesce(sum(amount), 0) AS amount
FROM facts
GROUP BY ALL
