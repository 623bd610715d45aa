-- The eligible ones of the valued cars, with group means and defaults filled in.
-- uses: valued_cars, frequent_models
SELECT * REPLACE (
    coalesce(power, avg(power) FILTER (brand IS NOT NULL) OVER (PARTITION BY brand)) AS power,
    coalesce(depreciation, avg(depreciation) FILTER (brand IS NOT NULL) OVER (PARTITION BY brand)) AS depreciation,
    coalesce(curb_weight, avg(curb_weight) FILTER (type_of_veh IS NOT NULL) OVER (PARTITION BY type_of_veh))
        AS curb_weight,
    coalesce(no_of_owners, 1) AS no_of_owners,
    CASE WHEN split_part(fuel_type, ' ', 1) = 'Diesel' THEN 'Diesel' ELSE coalesce(fuel_type, 'Petrol') END AS fuel_type
)
FROM valued_cars
WHERE manufactured > 2000 AND price > 5 AND reg_date IS NOT NULL AND arf IS NOT NULL AND opc_scheme IS NULL
    AND model IN (SELECT model FROM frequent_models WHERE has_sold)
