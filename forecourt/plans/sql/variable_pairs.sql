-- The statistics of each ordered pair of numeric columns, over the rows that have both.
-- uses: modelling_cars
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, COLUMNS([
        'arf', 'coe', 'coe_rebate', 'curb_weight', 'days_to_sell', 'depreciation', 'dereg_value', 'engine_cap',
        'manufactured', 'mileage', 'month_to_coe_expiry', 'no_of_owners', 'omv', 'parf_rebate', 'power', 'price',
        'road_tax', 'value', 'veh_age', 'veh_age_mths'
    ])::DOUBLE
    FROM modelling_cars
), cells AS (
    FROM numbered UNPIVOT INCLUDE NULLS (number FOR name IN (COLUMNS(* EXCLUDE (row_no))))
)
SELECT
    y.name AS y_name,
    x.name AS x_name,
    count(y.number + x.number) AS n_rows,
    min(y.number + 0 * x.number) < max(y.number + 0 * x.number) AS y_varies,
    min(x.number + 0 * y.number) < max(x.number + 0 * y.number) AS x_varies,
    corr(y.number, x.number) AS correlation,
    regr_slope(y.number, x.number) AS slope,
    regr_intercept(y.number, x.number) AS intercept
FROM cells AS y
JOIN cells AS x USING (row_no)
GROUP BY ALL
