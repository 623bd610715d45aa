-- The quick-sale features as z-scores.
-- uses: company_sales
WITH complete AS (
    SELECT * REPLACE (has_renewed_coe::INTEGER AS has_renewed_coe)
    FROM company_sales
    WHERE engine_cap + power + curb_weight + omv + mileage + veh_age_mths + month_to_coe_expiry IS NOT NULL
)
SELECT
    list_id, company, model, quick_sale,
    (price - avg(price) OVER ())
        / coalesce(nullif(stddev_pop(price) OVER (), 0), 1) AS z_price,
    (value - avg(value) OVER ())
        / coalesce(nullif(stddev_pop(value) OVER (), 0), 1) AS z_value,
    (engine_cap - avg(engine_cap) OVER ())
        / coalesce(nullif(stddev_pop(engine_cap) OVER (), 0), 1) AS z_engine_cap,
    (power - avg(power) OVER ())
        / coalesce(nullif(stddev_pop(power) OVER (), 0), 1) AS z_power,
    (curb_weight - avg(curb_weight) OVER ())
        / coalesce(nullif(stddev_pop(curb_weight) OVER (), 0), 1) AS z_curb_weight,
    (omv - avg(omv) OVER ())
        / coalesce(nullif(stddev_pop(omv) OVER (), 0), 1) AS z_omv,
    (mileage - avg(mileage) OVER ())
        / coalesce(nullif(stddev_pop(mileage) OVER (), 0), 1) AS z_mileage,
    (veh_age_mths - avg(veh_age_mths) OVER ())
        / coalesce(nullif(stddev_pop(veh_age_mths) OVER (), 0), 1) AS z_veh_age_mths,
    (month_to_coe_expiry - avg(month_to_coe_expiry) OVER ())
        / coalesce(nullif(stddev_pop(month_to_coe_expiry) OVER (), 0), 1) AS z_month_to_coe_expiry,
    (has_renewed_coe - avg(has_renewed_coe) OVER ())
        / coalesce(nullif(stddev_pop(has_renewed_coe) OVER (), 0), 1) AS z_has_renewed_coe,
    (is_premium_ad_car - avg(is_premium_ad_car) OVER ())
        / coalesce(nullif(stddev_pop(is_premium_ad_car) OVER (), 0), 1) AS z_is_premium_ad_car,
    (is_direct_owner_sale - avg(is_direct_owner_sale) OVER ())
        / coalesce(nullif(stddev_pop(is_direct_owner_sale) OVER (), 0), 1) AS z_is_direct_owner_sale,
    (is_consignment_car - avg(is_consignment_car) OVER ())
        / coalesce(nullif(stddev_pop(is_consignment_car) OVER (), 0), 1) AS z_is_consignment_car,
    (is_top_dealer - avg(is_top_dealer) OVER ())
        / coalesce(nullif(stddev_pop(is_top_dealer) OVER (), 0), 1) AS z_is_top_dealer
FROM complete
