-- The cars on sale near each seller's asking price.
-- uses: stored_cars
WITH bands AS (
    SELECT DISTINCT
        request_id, trim(price, ' ')::BIGINT - 5000 AS price_lower, trim(price, ' ')::BIGINT + 5000 AS price_upper
    FROM quote_requests
    WHERE regexp_full_match(trim(price, ' '), '-?[0-9]{1,9}')
), prices AS (
    SELECT price, count(*) AS n FROM stored_cars WHERE availability = 'Available' GROUP BY price
)
SELECT request_id, price_lower, price_upper, coalesce(sum(n), 0)::BIGINT AS price_comp
FROM bands
LEFT JOIN prices ON price BETWEEN price_lower AND price_upper
GROUP BY ALL
