-- The cleaned cars.
-- uses: imputed_cars
SELECT
    list_id, model, brand, availability, type_of_veh, fuel_type, arf, filled_coe AS coe, curb_weight, depreciation,
    filled_dereg_value AS dereg_value, engine_cap, mileage, no_of_owners, omv, power, price,
    filled_road_tax AS road_tax, manufactured, days_to_sell, veh_age, veh_age_mths, month_to_coe_expiry,
    has_renewed_coe, is_coe_car, is_low_mileage_car, is_premium_ad_car, is_direct_owner_sale, is_consignment_car,
    coe_rebate, parf_rebate, price - filled_dereg_value AS value
FROM imputed_cars
WHERE price - filled_dereg_value > 0
