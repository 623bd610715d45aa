-- The sold modelling cars, once per company, with the top-dealer flag and the quick-sale label.
-- uses: modelling_cars, listing_dealers, dealer_speed
SELECT
    modelling_cars.*, dealer_id, company,
    coalesce(is_top_dealer, 0) AS is_top_dealer, if(days_to_sell <= 7, 1, 0) AS quick_sale
FROM modelling_cars
LEFT JOIN listing_dealers USING (list_id)
LEFT JOIN dealer_speed USING (company)
WHERE availability = 'SOLD'
