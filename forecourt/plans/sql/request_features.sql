-- Age, fees and rebates of each valid pricing request.
-- uses: validate_requests
SELECT
    request_id,
    (12 * (year(asked) - reg_year) + month(asked) - reg_month - 1)::INTEGER AS veh_age_mths,
    120 + 12 * coalesce(coe_extend, 0) - veh_age_mths AS month_to_coe_expiry,
    if(coe_extend > 0, 1, 0) AS has_renewed_coe,
    20000 + 1.4e0 * greatest(omv - 20000, 0) + 1.8e0 * greatest(omv - 50000, 0) AS arf,
    coe * month_to_coe_expiry / coalesce(12 * coe_extend, 120) AS coe_rebate,
    CASE
        WHEN has_renewed_coe = 1 OR veh_age_mths >= 120 THEN 0
        WHEN veh_age_mths < 60 THEN 0.75 * arf
        ELSE (0.75e0 - 0.05e0 * (floor(veh_age_mths / 12) - 4)) * arf
    END AS parf_rebate,
    coe_rebate + parf_rebate AS dereg_value,
    trunc(round(dereg_value, 4))::BIGINT AS dereg_dollars
FROM validate_requests
JOIN (SELECT DISTINCT request_id, make_timestamp(epoch_us(requested_at)) AS asked FROM quote_requests)
    USING (request_id)
WHERE reject_reason IS NULL
