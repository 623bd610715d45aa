-- The adverts that a crawl adds to listings or to cars, with the fields of each new car's first page.
-- uses: first_links, advert_fields
WITH first_pages AS (
    SELECT * FROM advert_fields QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at, fetch_id) = 1
), flagged AS (
    SELECT *, list_id NOT IN (SELECT list_id FROM listings) AS listing_added,
           if(list_id IN (SELECT list_id FROM cars), NULL, query_url) AS url
    FROM first_links
)
SELECT list_id, dealer_id, listing_added, fetch_id IS NOT NULL AS car_added, fetch_id, company, model, availability,
       price, mileage, reg_date, date_posted,
       if(availability = 'SOLD', date_updated - date_posted, NULL)::INTEGER AS days_to_sell
FROM flagged LEFT JOIN first_pages USING (url)
WHERE listing_added OR car_added
