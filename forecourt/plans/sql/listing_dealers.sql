-- Each advert with its dealers' company names.
SELECT DISTINCT list_id, dealer_id, company
FROM listings
JOIN (SELECT DISTINCT dealer_id, company FROM dealers WHERE company IS NOT NULL) USING (dealer_id)
