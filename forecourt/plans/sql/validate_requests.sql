-- The pricing forms, typed or rejected.
-- uses: model_catalog
WITH forms AS (
    SELECT DISTINCT request_id, nullif(trim(COLUMNS(* EXCLUDE (request_id, requested_at)), ' '), '')
    FROM quote_requests
), judged AS (
    SELECT *, CASE
        WHEN model || reg_month || reg_year || mileage || coe || omv || power || engine_cap || curb_weight IS NULL
            THEN 'missing_field'
        WHEN NOT regexp_full_match(concat_ws(';', coe, omv, coalesce(price, '0'), ''), '(-?\d{1,9};){3}')
            OR NOT regexp_full_match(
                concat_ws(';', mileage, power, engine_cap, curb_weight, ''), '(-?\d{1,9}(\.\d+)?;){4}'
            )
            THEN 'bad_number'
        WHEN NOT regexp_full_match(concat_ws(';', reg_month, reg_year, ''), '(-?\d{1,9};){2}')
            OR try_cast(reg_month AS INTEGER) NOT BETWEEN 0 AND 11
            OR try_cast(reg_year AS INTEGER) NOT BETWEEN 1000 AND 9999
            THEN 'bad_date'
        WHEN coe_extend NOT IN ('5', '10') THEN 'bad_renewal'
        WHEN model NOT IN (SELECT model FROM model_catalog) THEN 'unknown_model'
    END AS reject_reason
    FROM forms
), accepted AS (
    SELECT
        request_id, model, reg_month::INTEGER AS reg_month, reg_year::INTEGER AS reg_year,
        coe_extend::INTEGER AS coe_extend, coe::BIGINT AS coe, omv::BIGINT AS omv, price::BIGINT AS price,
        mileage::DOUBLE AS mileage, power::DOUBLE AS power, engine_cap::DOUBLE AS engine_cap,
        curb_weight::DOUBLE AS curb_weight, (COLUMNS('^is_.*') IS NOT DISTINCT FROM '1')::INTEGER
    FROM judged
    WHERE reject_reason IS NULL
)
SELECT request_id, reject_reason, accepted.* EXCLUDE (request_id)
FROM judged
LEFT JOIN accepted USING (request_id)
