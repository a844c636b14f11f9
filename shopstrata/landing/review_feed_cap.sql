SELECT line_no, row_number() OVER (ORDER BY line_no) AS record_no, raw_line
FROM review_feed
WHERE raw_line <> ''
QUALIFY record_no <= 100000
