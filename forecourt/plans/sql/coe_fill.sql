-- Each car's certificate price, stated or filled.
-- uses: valued_cars
SELECT list_id, coe_my_cat, filled_coe AS coe, valued_cars.coe IS NULL AND filled_coe IS NOT NULL AS was_filled
FROM valued_cars
