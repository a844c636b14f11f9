WITH merged AS (
    SELECT * EXCLUDE (sheet_name), count(*) AS copies, count(DISTINCT sheet_name) AS sheets
    FROM retail_lines
    GROUP BY ALL
)
SELECT invoice, upper(trim(stock_code, ' ')) AS stock_code, trim(description, ' ') AS description,
    quantity, invoice_date, price::DECIMAL(18, 2) AS price, customer_no, country,
    (quantity * price::DECIMAL(24, 2))::DECIMAL(38, 2) AS amount,
    CASE WHEN invoice LIKE 'C%' THEN 'credit'
        WHEN invoice IS NOT NULL AND quantity > 0 AND price > 0 THEN 'sale'
        ELSE 'adjustment' END AS line_type,
    copies,
    concat_ws(',',
        CASE WHEN customer_no IS NULL THEN 'missing_customer' END,
        CASE WHEN stock_code IS NULL THEN 'missing_stock_code' END,
        CASE WHEN invoice_date IS NULL THEN 'missing_date' END,
        CASE WHEN sheets > 1 THEN 'in_several_sheets' END) AS dq_flags
FROM merged
