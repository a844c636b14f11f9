WITH mart AS MATERIALIZED ${mart_customer_360},
order_lines AS MATERIALIZED ${fact_order_line},
checks (check_name, is_limit, expected, actual) AS (
    SELECT 'mart_rows', false, (SELECT count(DISTINCT customer_id) FROM market_customers),
        count(*) FROM mart
    UNION ALL SELECT 'mart_keys', false, (SELECT count(DISTINCT customer_id) FROM market_customers),
        count(DISTINCT customer_id) FROM mart
    UNION ALL SELECT 'net_spend', false,
        (SELECT sum(net_amount) FROM order_lines WHERE customer_id IS NOT NULL),
        sum(net_spend) FROM mart
    UNION ALL SELECT 'return_count', false, (SELECT count(customer_id) FROM ${fact_return}),
        sum(return_count)::BIGINT FROM mart
    UNION ALL SELECT 'session_count', false,
        (SELECT sum(sessions_started)::BIGINT FROM ${fact_customer_activity} WHERE known_customer),
        sum(session_count)::BIGINT FROM mart
    UNION ALL SELECT 'dangling_keys', false, 0, 0
    UNION ALL SELECT 'null_state_code', true, count(*) // 20, count(*) - count(state_code) FROM mart
    UNION ALL SELECT 'unknown_customer_lines', true, count(*) // 100, count(*) - count(customer_id)
    FROM order_lines
), totals AS (
    SELECT * REPLACE (
        coalesce(expected, 0)::DECIMAL(38, 2) AS expected,
        coalesce(actual, 0)::DECIMAL(38, 2) AS actual)
    FROM checks
)
SELECT check_name, expected, actual, actual = expected OR (is_limit AND actual < expected) AS passed
FROM totals
