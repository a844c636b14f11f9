WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY stock_code) AS baskets FROM ${retail_baskets}
)
SELECT a.stock_code,
    (row_number() OVER (PARTITION BY a.stock_code ORDER BY count(*) DESC, b.stock_code))::INT AS rank_no,
    b.stock_code AS other_code, count(*) AS pair_baskets, count(*) / a.baskets AS confidence,
    count(*) / a.baskets / (b.baskets / (SELECT count(DISTINCT invoice) FROM members)) AS lift
FROM members a JOIN members b ON a.invoice = b.invoice AND a.stock_code <> b.stock_code
GROUP BY a.stock_code, b.stock_code, a.baskets, b.baskets
HAVING count(*) >= 3
QUALIFY rank_no <= 10
