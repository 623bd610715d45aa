-- The premium for each autofill request.
-- uses: model_catalog, model_spec_medians, coe_unpivot
WITH forms AS (
    SELECT DISTINCT request_id, nullif(trim(COLUMNS(* EXCLUDE (request_id, requested_at)), ' '), '')
    FROM autofill_requests
), judged AS (
    SELECT
        request_id,
        coe_extend,
        CASE
            WHEN model || brand || reg_month || reg_year IS NULL THEN 'missing_field'
            WHEN NOT regexp_full_match(lower(reg_month), 'jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec')
                OR NOT regexp_full_match(reg_year, '[1-9]\d{3}') THEN 'bad_date'
            WHEN coe_extend NOT IN ('5', '10') THEN 'bad_renewal'
            WHEN model_id IS NULL THEN 'unknown_model'
        END AS reject_reason,
        CASE WHEN reject_reason IS NULL THEN concat_ws(
            '-',
            upper(reg_month[1]) || lower(reg_month[2:]),
            try_cast(reg_year AS INTEGER) + if(coe_extend IS NULL, 0, 10),
            if(est_engine_cap < 1600, 'CAT_A', 'CAT_B')
        ) END AS coe_my_cat
    FROM forms
    LEFT JOIN model_catalog USING (model, brand)
    LEFT JOIN model_spec_medians USING (model, brand)
)
SELECT request_id, reject_reason, coe_my_cat, round_even(value / if(coe_extend = '5', 2, 1), 0)::BIGINT AS est_coe
FROM judged
LEFT JOIN coe_unpivot USING (coe_my_cat)
