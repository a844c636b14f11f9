WITH declared (field_name, declared_type) AS (
    VALUES ('rating', 'number'), ('timestamp', 'number'), ('helpful_vote', 'number'),
        ('title', 'string'), ('text', 'string'), ('product_id', 'string'), ('user_id', 'string'),
        ('images', 'array'), ('verified_purchase', 'boolean')
), line_keys AS (
    SELECT doc,
        unnest(list_distinct(json_keys(doc) || (SELECT list(field_name) FROM declared))) AS field_name
    FROM ${parsed_feed}
    WHERE doc IS NOT NULL
), found AS (
    SELECT field_name,
        CASE coalesce(json_type(doc, '/' || replace(replace(field_name, '~', '~0'), '/', '~1')), '')
            WHEN '' THEN 'absent' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' WHEN 'NULL' THEN 'null'
            ELSE 'number' END AS found_type
    FROM line_keys
)
SELECT field_name, found_type, declared_type,
    CASE WHEN declared_type IS NULL THEN 'extra' WHEN found_type = 'absent' THEN 'missing'
        WHEN found_type IN (declared_type, 'null') THEN 'ok' ELSE 'mistyped' END AS status,
    count(*) AS line_count
FROM found LEFT JOIN declared USING (field_name)
GROUP BY ALL
