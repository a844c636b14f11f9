WITH members AS MATERIALIZED (
    SELECT *, count(DISTINCT invoice) OVER () AS baskets FROM ${retail_baskets}
), singles AS MATERIALIZED (
    SELECT *, [stock_code] AS codes FROM members
    QUALIFY count(*) OVER (PARTITION BY stock_code) >= greatest(5, baskets / 100)
), pairs AS MATERIALIZED (
    SELECT s.invoice, s.baskets, list_append(s.codes, n.stock_code) AS codes
    FROM singles s JOIN singles n ON n.invoice = s.invoice AND n.stock_code > s.codes[-1]
    QUALIFY count(*) OVER (PARTITION BY s.codes, n.stock_code) >= greatest(5, s.baskets / 100)
), triples AS MATERIALIZED (
    SELECT s.invoice, s.baskets, list_append(s.codes, n.stock_code) AS codes
    FROM pairs s JOIN singles n ON n.invoice = s.invoice AND n.stock_code > s.codes[-1]
    QUALIFY count(*) OVER (PARTITION BY s.codes, n.stock_code) >= greatest(5, s.baskets / 100)
), quadruples AS (
    SELECT s.invoice, s.baskets, list_append(s.codes, n.stock_code) AS codes
    FROM triples s JOIN singles n ON n.invoice = s.invoice AND n.stock_code > s.codes[-1]
    QUALIFY count(*) OVER (PARTITION BY s.codes, n.stock_code) >= greatest(5, s.baskets / 100)
)
SELECT array_to_string(codes, '|') AS item_codes, len(codes)::INT AS set_size,
    count(*) AS basket_count, count(*) / baskets AS support
FROM (FROM pairs UNION ALL FROM triples UNION ALL FROM quadruples)
GROUP BY codes, baskets
