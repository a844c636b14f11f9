WITH arrivals(source_name, arrival_date) AS (
    SELECT 'clickstream', received_at::DATE FROM clickstream
    UNION ALL SELECT 'market_customers', exported_at::DATE FROM market_customers
    UNION ALL SELECT 'market_orders', exported_at::DATE FROM market_orders
    UNION ALL SELECT 'market_order_items', exported_at::DATE FROM market_order_items
), days AS (
    SELECT source_name, unnest(generate_series(
        min(arrivals.arrival_date), (SELECT max(arrival_date) FROM arrivals), INTERVAL 1 DAY))::DATE AS arrival_date
    FROM arrivals GROUP BY source_name
), counted AS (
    SELECT source_name, arrival_date, count(arrivals.source_name) AS row_count
    FROM days LEFT JOIN arrivals USING (source_name, arrival_date) GROUP BY ALL
), silences AS (
    SELECT *, greatest(0, arrival_date - 1 - max(arrival_date) FILTER (row_count > 0)
        OVER (PARTITION BY source_name ORDER BY arrival_date)) // 7 AS silent_weeks
    FROM counted
), compared AS (
    SELECT * EXCLUDE (silent_weeks), (
        SELECT median(past.row_count) FROM counted past
        WHERE past.source_name = today.source_name
            AND today.arrival_date - past.arrival_date - 7 * silent_weeks IN (7, 14, 21, 28)
        HAVING count(*) = 4) AS expected_rows
    FROM silences today
)
SELECT *, CASE WHEN expected_rows IS NULL THEN 'no_history'
    WHEN row_count = 0 AND expected_rows >= 1 THEN 'missing'
    WHEN abs(row_count - expected_rows) <= greatest(expected_rows / 2, 4 * sqrt(expected_rows + 1)) THEN 'normal'
    WHEN row_count < expected_rows THEN 'low' ELSE 'high' END AS status
FROM compared
