-- The companies by how fast they sell.
-- uses: clean_cars, listing_dealers
SELECT
    company,
    count(*) AS n_sold,
    avg(days_to_sell) AS mean_days,
    if(mean_days <= 7, 1, 0) AS is_top_dealer,
    row_number() OVER (ORDER BY avg(days_to_sell) NULLS LAST, company) AS speed_rank
FROM clean_cars
JOIN listing_dealers USING (list_id)
WHERE availability = 'SOLD'
GROUP BY company
HAVING count(*) > 10
