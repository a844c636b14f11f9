WITH checked AS (
    SELECT *, CASE
        WHEN row_number() OVER (PARTITION BY order_id, payment_no) > 1 THEN 'repeat'
        WHEN order_id NOT IN (SELECT order_id FROM market_orders) THEN 'unknown_order'
        WHEN coalesce(amount, 0) <= 0 THEN 'bad_amount'
        WHEN coalesce(lower(trim(payment_type, ' ')), '') NOT IN
            ('credit_card', 'bank_slip', 'debit_card', 'voucher') THEN 'bad_type'
        WHEN coalesce(installments, 0) NOT BETWEEN 1 AND 24 THEN 'bad_installments' END AS reason
    FROM market_payments
)
SELECT order_id, payment_no, lower(trim(payment_type, ' ')) AS payment_type, installments,
    amount::DECIMAL(18, 2) AS amount,
    CASE WHEN reason IS NULL THEN 'silver' ELSE 'quarantine' END AS destination, reason
FROM checked
