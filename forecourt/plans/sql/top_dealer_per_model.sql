-- The company that has sold the most of each model.
SELECT model, company AS top_dealer, count(*) AS top_dealer_sold
FROM (SELECT DISTINCT list_id, model FROM cars WHERE availability = 'SOLD' AND model IS NOT NULL)
JOIN listings USING (list_id)
JOIN (SELECT DISTINCT dealer_id, company FROM dealers WHERE company IS NOT NULL) USING (dealer_id)
GROUP BY model, company
QUALIFY row_number() OVER (PARTITION BY model ORDER BY count(*) DESC, company) = 1
