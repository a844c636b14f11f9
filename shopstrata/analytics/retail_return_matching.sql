WITH grouped AS (
    SELECT line_type, invoice, stock_code, customer_no, invoice_date, sum(quantity)::BIGINT AS units
    FROM ${silver_retail_lines}
    WHERE stock_code IS NOT NULL AND invoice_date IS NOT NULL AND (line_type = 'sale' OR quantity < 0)
    GROUP BY ALL
)
SELECT c.invoice AS credit_invoice, c.stock_code, c.customer_no, c.invoice_date AS credited_at,
    -c.units AS returned_units, s.invoice AS sale_invoice, s.invoice_date AS sold_at,
    s.units AS sold_units,
    CASE WHEN s.units IS NULL THEN 'unmatched' WHEN -c.units > s.units THEN 'excess'
        ELSE 'matched' END AS status
FROM (SELECT * FROM grouped WHERE line_type = 'credit') c
LEFT JOIN (SELECT * FROM grouped WHERE line_type = 'sale') s
    ON s.customer_no = c.customer_no AND s.stock_code = c.stock_code
    AND s.invoice_date <= c.invoice_date
QUALIFY row_number() OVER (
    PARTITION BY c.invoice, c.stock_code, c.customer_no, c.invoice_date
    ORDER BY s.invoice_date DESC, s.invoice DESC) = 1
