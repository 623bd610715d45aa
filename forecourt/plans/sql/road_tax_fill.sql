-- Each car's road tax, stated or filled.
-- uses: valued_cars
SELECT list_id, filled_road_tax AS road_tax, valued_cars.road_tax IS NULL AS was_filled
FROM valued_cars
