-- The adverts stored as available whose address shows in the sold index.
-- uses: listing_links, available_listings
SELECT available.list_id, query_url, min(fetched_at) AS first_seen_sold
FROM available_listings AS available JOIN listing_links USING (query_url)
WHERE kind = 'index_sold'
GROUP BY ALL
