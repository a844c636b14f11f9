SELECT replace(replace(sheet_name, ' ', '_'), '-', '_') AS folder,
    coalesce(invoice, '') AS invoice, coalesce(stock_code, '') AS stock_code,
    coalesce(description, '') AS description, quantity, invoice_date,
    price::DECIMAL(18, 2) AS price, customer_no, coalesce(country, '') AS country
FROM retail_lines
