-- The Kaplan-Meier share of eligible adverts sold by each day, for the market and for each model.
-- uses: eligible_cars
WITH durations AS (
    SELECT model, availability = 'SOLD' AS sold,
           CASE availability WHEN 'SOLD' THEN days_to_sell WHEN 'Available' THEN DATE '2019-02-28' - date_posted END AS days
    FROM eligible_cars
), per_day AS (
    SELECT scope, group_name, greatest(days, 0)::INTEGER AS day_no,
           count(*) FILTER (sold) AS n_sold, count(*) FILTER (NOT sold) AS n_unsold
    FROM (SELECT 'market' AS scope, 'all' AS group_name, * FROM durations UNION ALL SELECT 'model', model, * FROM durations)
    WHERE days IS NOT NULL
    GROUP BY ALL
), risks AS (
    SELECT *, (sum(n_sold + n_unsold) OVER (PARTITION BY scope, group_name ORDER BY day_no DESC))::BIGINT AS at_risk
    FROM per_day
)
SELECT scope, group_name, day_no, at_risk, n_sold, n_unsold,
       1 - product(1 - n_sold / at_risk) OVER (PARTITION BY scope, group_name ORDER BY day_no) AS share_sold
FROM risks
