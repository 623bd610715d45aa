-- The models with more than ten adverts.
-- uses: quality_filter
SELECT
    model,
    count(*) AS adverts,
    EXISTS (FROM quality_filter AS sound WHERE sound.model = cars.model AND sound.availability = 'SOLD') AS has_sold
FROM cars
WHERE model IS NOT NULL
GROUP BY model
HAVING count(*) > 10
