-- The median specifications of each model.
-- uses: stored_cars
SELECT
    model, brand, count(*) AS adverts,
    median(engine_cap) AS est_engine_cap, median(power) AS est_power, median(curb_weight) AS est_curb_weight
FROM stored_cars
WHERE model IS NOT NULL AND brand IS NOT NULL
GROUP BY model, brand
