-- The sound adverts of frequent models that have sold.
-- uses: quality_filter, frequent_models
SELECT *
FROM quality_filter
WHERE model IN (SELECT model FROM frequent_models WHERE has_sold)
