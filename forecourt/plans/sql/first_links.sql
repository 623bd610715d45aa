-- The link by which each advert was first seen on sale.
-- uses: listing_links
SELECT list_id, list_query, dealer_id, query_url, fetched_at AS first_seen
FROM listing_links
WHERE kind = 'index_available'
QUALIFY row_number() OVER (PARTITION BY list_id ORDER BY fetched_at, fetch_id, link_no) = 1
