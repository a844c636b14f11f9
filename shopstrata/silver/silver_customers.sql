SELECT *,
    concat_ws(',',
        CASE WHEN email IS NULL THEN 'missing_email' END,
        CASE WHEN NOT regexp_full_match(coalesce(zip_prefix, ''), '[0-9]{5}') THEN 'bad_zip' END,
        CASE WHEN city IS NULL THEN 'missing_city' END,
        CASE WHEN state_code IS NULL THEN 'missing_state' END) AS dq_flags
FROM ${current_customers}
