-- The adverts on sale per model.
SELECT model, count(*) AS num_models
FROM cars
WHERE availability = 'Available' AND model IS NOT NULL
GROUP BY model
