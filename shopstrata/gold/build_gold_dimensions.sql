WITH sizes (dimension_table, row_count) AS (
    SELECT 'dim_date', count(*) FROM ${dim_date}
    UNION ALL SELECT 'dim_geography', count(*) FROM ${dim_geography}
    UNION ALL SELECT 'dim_customer', count(*) FROM ${dim_customer}
    UNION ALL SELECT 'dim_product', count(*) FROM ${dim_product}
    UNION ALL SELECT 'dim_seller', count(*) FROM ${dim_seller}
    UNION ALL SELECT 'dim_promotion', count(*) FROM ${dim_promotion}
    UNION ALL SELECT 'dim_shipping_method', count(*) FROM ${dim_shipping_method}
)
SELECT *, row_count AS distinct_keys, 1::BIGINT AS unknown_rows, 0::BIGINT AS changed_keys FROM sizes
