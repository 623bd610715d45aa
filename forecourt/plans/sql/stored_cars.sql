-- The stored cars, with NaN as null.
SELECT * REPLACE (
    if(isnan(arf), NULL, arf) AS arf,
    if(isnan(coe), NULL, coe) AS coe,
    if(isnan(curb_weight), NULL, curb_weight) AS curb_weight,
    if(isnan(depreciation), NULL, depreciation) AS depreciation,
    if(isnan(dereg_value), NULL, dereg_value) AS dereg_value,
    if(isnan(engine_cap), NULL, engine_cap) AS engine_cap,
    if(isnan(mileage), NULL, mileage) AS mileage,
    if(isnan(no_of_owners), NULL, no_of_owners) AS no_of_owners,
    if(isnan(omv), NULL, omv) AS omv,
    if(isnan(power), NULL, power) AS power,
    if(isnan(price), NULL, price) AS price,
    if(isnan(road_tax), NULL, road_tax) AS road_tax
)
FROM cars
