-- The lines of value and of OMV on each other column.
-- uses: variable_pairs
SELECT
    y_name AS target, x_name AS feature, n_rows,
    if(x_varies, slope, NULL) AS slope, if(x_varies, intercept, NULL) AS intercept
FROM variable_pairs
WHERE y_name = 'value' AND x_name <> 'value' OR y_name = 'omv' AND x_name NOT IN ('omv', 'price', 'value')
