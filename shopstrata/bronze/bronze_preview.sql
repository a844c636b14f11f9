SELECT (row_number() OVER (ORDER BY event_id))::INT AS row_no, event_id, user_id, event_type,
    product_id, event_time, count(*) OVER () AS table_rows
FROM clickstream
QUALIFY row_no <= 10
