-- The brands by adverts and by median price.
-- uses: clean_cars
SELECT
    brand,
    count(*) AS adverts,
    median(price) AS median_price,
    row_number() OVER (ORDER BY count(*) DESC, brand)::INTEGER AS count_rank,
    row_number() OVER (ORDER BY median(price), brand)::INTEGER AS price_rank
FROM clean_cars
WHERE brand IS NOT NULL
GROUP BY brand
