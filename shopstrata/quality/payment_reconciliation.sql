WITH charges AS (
    SELECT order_id, sum(coalesce(price, 0) - discount + coalesce(freight, 0)) AS due
    FROM ${current_lines}
    GROUP BY ALL
), payments AS (
    SELECT order_id, sum(coalesce(amount, 0)) AS paid
    FROM (SELECT DISTINCT * FROM market_payments)
    GROUP BY ALL
)
SELECT order_id, coalesce(due, 0) AS amount_due, coalesce(paid, 0) AS amount_paid,
    amount_paid - amount_due AS difference,
    CASE WHEN exported_at IS NULL THEN 'unknown_order' WHEN due IS NULL THEN 'no_lines'
        WHEN paid IS NULL THEN 'no_payment' WHEN abs(difference) <= 0.01 THEN 'matched'
        WHEN difference > 0 THEN 'overpaid' ELSE 'underpaid' END AS status
FROM ${current_orders} FULL JOIN charges USING (order_id) FULL JOIN payments USING (order_id)
