-- The addresses of the adverts stored as available.
SELECT DISTINCT list_id, query_url
FROM listings
JOIN cars USING (list_id)
WHERE availability = 'Available'
