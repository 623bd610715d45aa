-- The first link of every strong element on an index page, if it leads to an advert.
-- uses: page_tags
WITH bold AS (
    SELECT fetch_id, strong.place, arg_min_null(link.href, link.place) AS list_query
    FROM page_tags AS strong JOIN page_tags AS link USING (fetch_id)
    WHERE strong.name = 'strong' AND link.name = 'a' AND link.place BETWEEN strong.place AND strong.ends_at
    GROUP BY ALL
)
SELECT fetch_id, (row_number() OVER (PARTITION BY fetch_id ORDER BY place) - 1)::INTEGER AS link_no, kind, fetched_at,
       list_query, parts[4] AS list_id, parts[6] AS dealer_id,
       'https://cars.example.com/used_cars/' || list_query AS query_url
FROM (SELECT *, regexp_split_to_array(list_query, '[^a-zA-Z0-9\s]') AS parts FROM bold)
JOIN (SELECT DISTINCT fetch_id, kind, fetched_at FROM raw_pages) USING (fetch_id)
WHERE kind IN ('index_available', 'index_sold') AND starts_with(list_query, 'info.php?ID') AND len(parts) > 5
