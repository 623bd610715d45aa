-- The correlation of every pair of numeric columns.
-- uses: variable_pairs
SELECT y_name AS var_a, x_name AS var_b, n_rows, if(x_varies AND y_varies, correlation, NULL) AS correlation
FROM variable_pairs
WHERE y_name > x_name
