-- The bins of each measure.
-- uses: measure_values
WITH axes AS (
    SELECT
        measure,
        min(x) AS lowest,
        max(x) - min(x) AS span,
        2 * (quantile_cont(x, 0.75) - quantile_cont(x, 0.25)) / pow(count(*), 1 / 3) AS width,
        least(50, CASE
            WHEN span = 0 THEN 1
            WHEN width = 0 THEN floor(sqrt(count(*)))
            ELSE ceil(span / width)
        END)::INTEGER AS bins
    FROM measure_values
    GROUP BY measure
), counts AS (
    SELECT measure, if(span = 0, 0, least(floor((x - lowest) * bins / span), bins - 1)) AS bin_no, count(*) AS n_rows
    FROM measure_values
    JOIN axes USING (measure)
    GROUP BY ALL
)
SELECT
    measure,
    bin_no::INTEGER AS bin_no,
    lowest + bin_no * span / bins AS bin_lower,
    lowest + (bin_no + 1) * span / bins AS bin_upper,
    coalesce(n_rows, 0) AS n_rows
FROM (SELECT *, unnest(range(bins)) AS bin_no FROM axes)
LEFT JOIN counts USING (measure, bin_no)
