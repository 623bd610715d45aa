-- The cleaned cars with their mileage filled from a line on age.
-- uses: clean_cars
WITH lines AS (
    SELECT
        is_low_mileage_car AS flag,
        regr_intercept(mileage, veh_age_mths) AS a,
        regr_slope(mileage, veh_age_mths) AS b
    FROM clean_cars
    WHERE mileage IS NOT NULL
    GROUP BY ROLLUP (is_low_mileage_car)
    HAVING count(DISTINCT veh_age_mths) > 1
)
SELECT
    clean_cars.* REPLACE (coalesce(
        mileage,
        own.a + own.b * veh_age_mths,
        (SELECT a FROM lines WHERE flag IS NULL) + (SELECT b FROM lines WHERE flag IS NULL) * veh_age_mths
    ) AS mileage),
    clean_cars.mileage AS stated_mileage
FROM clean_cars
LEFT JOIN lines AS own ON own.flag = is_low_mileage_car
