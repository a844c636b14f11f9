WITH points AS (
    SELECT zip_prefix, lat, lng,
        lower(nullif(trim(city, ' '), '')) AS city,
        upper(nullif(trim(state_code, ' '), '')) AS state_code,
        abs(lat) <= 90 AND abs(lng) <= 180 AND (lat <> 0 OR lng <> 0) AS usable
    FROM (SELECT DISTINCT * FROM market_geolocation)
), counted AS (
    SELECT *,
        count(city) OVER (PARTITION BY zip_prefix, city) AS city_rows,
        count(state_code) OVER (PARTITION BY zip_prefix, state_code) AS state_rows
    FROM points
)
SELECT left(sha256(zip_prefix), 32) AS geography_key, zip_prefix,
    first(city ORDER BY city_rows DESC, city) AS city,
    first(state_code ORDER BY state_rows DESC, state_code) AS state_code,
    avg(lat) FILTER (usable) AS lat, avg(lng) FILTER (usable) AS lng,
    count(*) FILTER (usable) AS point_count
FROM counted
GROUP BY zip_prefix
UNION ALL BY NAME SELECT '-1' AS geography_key
