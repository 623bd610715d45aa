-- The sold cars with their companies.
-- uses: company_sales
SELECT list_id, dealer_id, company, model, price, value, days_to_sell, is_top_dealer, quick_sale
FROM company_sales
