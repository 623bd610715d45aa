-- The values beyond the whiskers.
-- uses: box_points
SELECT chart, group_name, x, if(x < q1, 'low', 'high') AS side, count(*) AS n_rows
FROM box_points
WHERE is_outlier
GROUP BY ALL
