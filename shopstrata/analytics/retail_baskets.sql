-- The distinct products on each sales invoice.
SELECT DISTINCT invoice, stock_code
FROM ${silver_retail_lines}
WHERE line_type = 'sale' AND stock_code <> ''
