-- The quartiles, whiskers and outlier count of each box.
-- uses: box_points
SELECT
    chart, group_name, count(*) AS n_rows, q1, median, q3,
    least(q1, min(x) FILTER (NOT is_outlier)) AS whisker_low,
    greatest(q3, max(x) FILTER (NOT is_outlier)) AS whisker_high,
    count(*) FILTER (is_outlier) AS outliers
FROM box_points
GROUP BY chart, group_name, q1, median, q3
