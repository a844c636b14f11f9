WITH lines AS (
    SELECT *, CASE WHEN line_type = 'sale' THEN invoice_date::DATE END AS sold_on
    FROM ${silver_retail_lines}
    WHERE line_type <> 'adjustment' AND customer_no IS NOT NULL AND invoice_date IS NOT NULL
), measures AS (
    SELECT customer_no, ((SELECT max(sold_on) FROM lines) - max(sold_on))::INT AS recency_days,
        count(DISTINCT invoice) FILTER (line_type = 'sale') AS frequency, sum(amount) AS monetary
    FROM lines
    GROUP BY customer_no
    HAVING frequency > 0
)
-- A value lies above the k-th cut exactly if at least k fifths of all values lie below it.
SELECT *,
    (5 - (rank() OVER (ORDER BY recency_days) - 1) * 5 // count(*) OVER ())::INT AS r_score,
    (1 + (rank() OVER (ORDER BY frequency) - 1) * 5 // count(*) OVER ())::INT AS f_score,
    (1 + (rank() OVER (ORDER BY monetary) - 1) * 5 // count(*) OVER ())::INT AS m_score
FROM measures
