-- Each car's rebates and deregistration value.
-- uses: valued_cars
SELECT list_id, coe_rebate, parf_rebate, filled_dereg_value AS dereg_value
FROM valued_cars
