-- The Gaussian density of each measure at 100 points.
-- uses: measure_values
WITH curves AS (
    SELECT measure, stddev_samp(x) * pow(count(*), -0.2) AS h, min(x) - 3 * h AS low, max(x) + 3 * h AS high
    FROM measure_values
    GROUP BY measure
    HAVING min(x) < max(x)
), points AS (
    SELECT measure, h, point_no::INTEGER AS point_no, low + point_no * (high - low) / 99 AS place
    FROM (SELECT *, unnest(range(100)) AS point_no FROM curves)
), densities AS (
    SELECT measure, point_no, place, avg(exp(-pow((place - x) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
    FROM points
    JOIN measure_values USING (measure)
    GROUP BY ALL
)
SELECT measure, point_no, place AS x, if(density < 1e-15, 0, density) AS density
FROM densities
