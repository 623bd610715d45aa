-- The cars after the confirmed sales have been merged in.
-- uses: stored_cars, confirmed_sales
SELECT list_id, model, 'SOLD' AS availability, price, sale.date_posted, sale.date_updated, sale.date_scraped,
       sale.days_to_sell, true AS was_updated
FROM stored_cars JOIN confirmed_sales AS sale USING (list_id)
UNION ALL
SELECT list_id, model, availability, price, date_posted, date_updated, date_scraped, days_to_sell, false
FROM stored_cars ANTI JOIN confirmed_sales USING (list_id)
