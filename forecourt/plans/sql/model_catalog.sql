-- The priceable models with their menu ids.
-- uses: eligible_cars
SELECT row_number() OVER (ORDER BY model, brand NULLS LAST) - 1 AS model_id, model, brand
FROM (SELECT DISTINCT model, brand FROM eligible_cars WHERE availability = 'SOLD')
