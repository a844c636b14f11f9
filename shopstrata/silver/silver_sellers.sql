SELECT *,
    concat_ws(',',
        CASE WHEN seller_name IS NULL THEN 'missing_name' END,
        CASE WHEN NOT regexp_full_match(coalesce(zip_prefix, ''), '[0-9]{5}') THEN 'bad_zip'
            WHEN zip_prefix NOT IN (SELECT zip_prefix FROM market_geolocation) THEN 'unmapped_zip' END,
        CASE WHEN state_code IS NULL THEN 'missing_state' END) AS dq_flags
FROM ${current_sellers}
