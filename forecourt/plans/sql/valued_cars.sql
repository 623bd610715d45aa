-- Every stored car with its flags, certificate terms, and filled taxes and rebates.
-- uses: stored_cars, coe_unpivot
WITH terms AS (
    SELECT
        *,
        list_sort(list_distinct([
            'is_' || replace(lower(piece), ' ', '_')
            FOR piece IN string_split(coalesce(category, ''), ', ') IF piece <> ''
        ])) AS flags,
        (year(date_posted) - year(reg_date))::INTEGER AS veh_age,
        date_diff('month', date_trunc('month', reg_date), date_trunc('month', date_posted))::INTEGER AS veh_age_mths,
        coalesce(contains(list_title, 'New 5-yr COE'), false) AS has_5yr_coe,
        coalesce(contains(list_title, 'New 10-yr COE'), false) AS has_10yr_coe,
        coalesce(contains(list_title, 'COE till'), false) AS has_coe_date
    FROM stored_cars
), dated AS (
    SELECT
        *,
        list_contains(flags, 'is_coe_car')::INTEGER AS is_coe_car,
        list_contains(flags, 'is_low_mileage_car')::INTEGER AS is_low_mileage_car,
        list_contains(flags, 'is_premium_ad_car')::INTEGER AS is_premium_ad_car,
        list_contains(flags, 'is_direct_owner_sale')::INTEGER AS is_direct_owner_sale,
        list_contains(flags, 'is_consignment_car')::INTEGER AS is_consignment_car,
        has_5yr_coe OR has_10yr_coe OR has_coe_date AS has_renewed_coe,
        CASE
            WHEN has_5yr_coe THEN date_posted + INTERVAL 5 YEAR
            WHEN has_10yr_coe THEN date_posted + INTERVAL 10 YEAR
            WHEN has_coe_date THEN try_strptime(regexp_extract(list_title, 'COE till (\d{1,2}/\d{4,})?', 1), '%m/%Y')
            ELSE reg_date + INTERVAL 10 YEAR
        END::DATE AS coe_expiry_date,
        strftime(CASE
            WHEN has_5yr_coe OR has_10yr_coe THEN date_posted
            WHEN has_coe_date THEN reg_date + INTERVAL 10 YEAR
            ELSE reg_date
        END, '%b-%Y') || CASE WHEN engine_cap < 1600 THEN '-CAT_A' ELSE '-CAT_B' END AS coe_my_cat
    FROM terms
)
SELECT
    dated.*,
    date_diff('month', date_trunc('month', date_posted), date_trunc('month', coe_expiry_date))::INTEGER
        AS month_to_coe_expiry,
    coalesce(coe, premium.value / CASE WHEN has_5yr_coe THEN 2 ELSE 1 END) AS filled_coe,
    coalesce(road_tax, 0.782e0 * CASE
        WHEN engine_cap IS NULL THEN 0
        WHEN engine_cap <= 600 THEN 400
        WHEN engine_cap <= 1000 THEN 400 + 0.25 * (engine_cap - 600)
        WHEN engine_cap <= 1600 THEN 500 + 0.75 * (engine_cap - 1000)
        WHEN engine_cap <= 3000 THEN 950 + 1.5 * (engine_cap - 1600)
        ELSE 3050 + 2 * (engine_cap - 3000)
    END * CASE WHEN veh_age > 10 THEN 1 + 0.1e0 * (veh_age - 10) ELSE 1 END) AS filled_road_tax,
    filled_coe * month_to_coe_expiry / CASE WHEN has_5yr_coe THEN 60 ELSE 120 END AS coe_rebate,
    CASE
        WHEN is_coe_car = 1 OR veh_age >= 10 THEN 0
        WHEN veh_age < 5 THEN 0.75 * arf
        ELSE (0.75e0 - 0.05e0 * (veh_age - 4)) * arf
    END AS parf_rebate,
    coalesce(dereg_value, coe_rebate + parf_rebate) AS filled_dereg_value
FROM dated
LEFT JOIN coe_unpivot AS premium USING (coe_my_cat)
