-- The premiums by month and category.
SELECT bid_month || '-' || bid_year || '-' || upper(category) AS coe_my_cat, upper(category) AS coe_cat, value
FROM coe_wide UNPIVOT INCLUDE NULLS (value FOR category IN (cat_a, cat_b, cat_c, cat_d, cat_e))
