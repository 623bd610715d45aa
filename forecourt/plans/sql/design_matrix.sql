-- The training rows of the value model.
-- uses: modelling_cars
SELECT
    list_id, model, engine_cap, power, curb_weight, omv, mileage,
    veh_age_mths::DOUBLE AS veh_age_mths,
    month_to_coe_expiry::DOUBLE AS month_to_coe_expiry,
    (nullif(dense_rank() OVER (ORDER BY model), 1) + 5)::INTEGER AS model_position,
    (count(DISTINCT model) OVER () + 6)::INTEGER AS width,
    value,
    ln(value) AS ln_value
FROM modelling_cars
WHERE engine_cap + power + curb_weight + omv + mileage + veh_age_mths + month_to_coe_expiry IS NOT NULL
