-- Each dealer's rows before and after whole-row repeats are removed.
SELECT 'listings' AS table_name, dealer_id, count(*) AS rows_before, count(DISTINCT listings) AS rows_after
FROM listings GROUP BY dealer_id
UNION ALL
SELECT 'dealers', dealer_id, count(*), count(DISTINCT dealers) FROM dealers GROUP BY dealer_id
UNION ALL
SELECT 'salespeople', dealer_id, count(*), count(DISTINCT salespeople) FROM salespeople GROUP BY dealer_id
