-- Each car's age and certificate terms.
-- uses: valued_cars
SELECT
    list_id, veh_age, veh_age_mths, has_5yr_coe, has_10yr_coe, has_coe_date, has_renewed_coe,
    coe_expiry_date, month_to_coe_expiry, coe_my_cat
FROM valued_cars
