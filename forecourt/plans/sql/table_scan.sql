-- The cars of one status and brand within a price range.
-- uses: stored_cars
SELECT list_id, model, brand, availability, price, engine_cap, power, curb_weight, date_posted
FROM stored_cars
WHERE availability = 'Available' AND brand = 'Land Rover' AND price BETWEEN 20000 AND 150000
