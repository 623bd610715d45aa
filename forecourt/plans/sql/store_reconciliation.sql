-- The adverts on which the tables disagree.
SELECT list_id, 'listing_without_car' AS problem FROM listings ANTI JOIN cars USING (list_id)
UNION
SELECT list_id, 'car_without_listing' FROM cars ANTI JOIN listings USING (list_id)
UNION
SELECT list_id, 'several_dealers' FROM listings GROUP BY list_id HAVING count(DISTINCT dealer_id) > 1
UNION
SELECT list_id, 'unknown_dealer' FROM listings ANTI JOIN dealers USING (dealer_id)
UNION
SELECT list_id, 'repeated_car' FROM cars GROUP BY list_id HAVING count(*) > 1
UNION
SELECT list_id, 'status_conflict' FROM cars
WHERE availability IN ('SOLD', 'Available')
GROUP BY list_id HAVING count(DISTINCT availability) = 2
