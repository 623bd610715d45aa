-- The sound adverts.
-- uses: stored_cars
SELECT *
FROM stored_cars
WHERE manufactured > 2000 AND price > 5 AND reg_date IS NOT NULL AND arf IS NOT NULL AND opc_scheme IS NULL
