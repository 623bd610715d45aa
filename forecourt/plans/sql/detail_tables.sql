-- The detail tables of each page, numbered in document order.
-- uses: page_tags
SELECT fetch_id, row_number() OVER (PARTITION BY fetch_id ORDER BY place) AS table_no, place, ends_at
FROM page_tags
WHERE name = 'table' AND cellspacing = '0' AND cellpadding = '5' AND width = '100%'
