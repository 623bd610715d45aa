-- The eligible cars' columns that means and defaults fill.
-- uses: imputed_cars
SELECT list_id, brand, type_of_veh, power, depreciation, curb_weight, no_of_owners, fuel_type
FROM imputed_cars
