-- The brands that get an indicator.
-- uses: quality_filter, frequent_models
SELECT brand, (row_number() OVER (ORDER BY brand) - 1)::INTEGER AS brand_no
FROM (SELECT DISTINCT brand FROM quality_filter SEMI JOIN frequent_models USING (model) WHERE brand <> 'Toyota')
