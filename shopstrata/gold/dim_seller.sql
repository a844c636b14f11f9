SELECT left(sha256(seller_id::VARCHAR), 32) AS seller_key, seller_id, seller_name, city, state_code,
    CASE WHEN zip_prefix IN (SELECT zip_prefix FROM market_geolocation)
        THEN zip_prefix END AS geography_zip
FROM ${current_sellers}
UNION ALL BY NAME SELECT '-1' AS seller_key
