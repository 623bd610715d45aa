-- How many stored rows each rule removes.
-- uses: stored_cars, frequent_models, imputed_cars, modelling_cars
WITH outcomes AS (
    SELECT list_id, CASE
        WHEN model IS NULL THEN 1
        WHEN adverts IS NULL THEN 2
        WHEN coalesce(manufactured, 0) <= 2000 THEN 3
        WHEN coalesce(price, 0) <= 5 THEN 4
        WHEN reg_date IS NULL THEN 5
        WHEN opc_scheme IS NOT NULL THEN 6
        WHEN arf IS NULL THEN 7
        WHEN NOT has_sold THEN 8
    END AS step_no
    FROM stored_cars
    LEFT JOIN frequent_models USING (model)
    UNION ALL
    SELECT list_id, CASE WHEN filled_dereg_value IS NULL THEN 9 WHEN price - filled_dereg_value <= 0 THEN 10 END
    FROM imputed_cars
    UNION ALL
    SELECT
        list_id,
        if(engine_cap + power + curb_weight + omv + mileage + veh_age_mths + month_to_coe_expiry IS NULL, 11, 12)
    FROM modelling_cars
)
SELECT step_no, outcome, count(list_id) AS n_rows, count(DISTINCT list_id) AS adverts
FROM (VALUES
    (1, 'no_model'), (2, 'rare_model'), (3, 'too_old'), (4, 'no_price'), (5, 'no_reg_date'), (6, 'off_peak'),
    (7, 'no_arf'), (8, 'never_sold'), (9, 'no_dereg_value'), (10, 'no_value'), (11, 'incomplete'), (12, 'kept')
) AS steps (step_no, outcome)
LEFT JOIN outcomes USING (step_no)
GROUP BY step_no, outcome
