-- Each cleaned car's mileage, stated or filled.
-- uses: modelling_cars
SELECT list_id, veh_age_mths, is_low_mileage_car, mileage, stated_mileage IS NULL AND mileage IS NOT NULL AS was_filled
FROM modelling_cars
