-- The adverts of models whose power varies widely.
-- uses: stored_cars
SELECT list_id, model, power, stddev_samp(power) OVER (PARTITION BY model) AS power_sd
FROM stored_cars
WHERE model IS NOT NULL
QUALIFY power_sd > 10
