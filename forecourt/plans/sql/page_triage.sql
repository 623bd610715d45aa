-- The detail tables of each advert page, whether the first holds the dates, and the status that follows.
-- uses: detail_tables
WITH counted AS (
    SELECT fetch_id, count(*)::INTEGER AS n_tables FROM detail_tables GROUP BY fetch_id
), dated AS (
    SELECT fetch_id
    FROM detail_tables AS car JOIN page_tags AS tag USING (fetch_id)
    WHERE table_no = 1 AND tag.place BETWEEN car.place AND car.ends_at AND name = 'div' AND id = 'usedcar_postdate'
)
SELECT fetch_id, url, coalesce(n_tables, 0) AS detail_tables, has_dates,
       CASE WHEN n_tables IS NULL THEN 'expired' WHEN NOT has_dates THEN 'no_dates' WHEN n_tables = 1 THEN 'no_seller'
            ELSE 'ok' END AS status
FROM (SELECT DISTINCT fetch_id, url, fetch_id IN (FROM dated) AS has_dates FROM raw_pages WHERE kind = 'advert')
LEFT JOIN counted USING (fetch_id)
