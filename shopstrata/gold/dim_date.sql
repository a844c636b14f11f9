WITH times AS (
    SELECT unnest([purchased_at, shipped_at, delivered_at]) AS moment FROM market_orders
    UNION ALL SELECT returned_at FROM market_order_items
    UNION ALL SELECT event_at FROM ${typed_events}
), calendar AS (
    SELECT unnest(generate_series(min(moment)::DATE, max(moment)::DATE, INTERVAL 1 DAY))::DATE AS d
    FROM times
    UNION ALL SELECT NULL
)
SELECT coalesce(strftime(d, '%Y%m%d')::INT, -1) AS date_key, d AS calendar_date,
    year(d)::INT AS year_no, quarter(d)::INT AS quarter_no, month(d)::INT AS month_no,
    day(d)::INT AS day_no, isodow(d)::INT AS weekday_no, week(d)::INT AS iso_week,
    isodow(d) > 5 AS is_weekend
FROM calendar
