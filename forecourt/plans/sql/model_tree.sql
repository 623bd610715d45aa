-- The menu nested by brand.
-- uses: model_catalog
SELECT min(model_id) AS first_id, brand, list({'id': model_id, 'text': model} ORDER BY model_id) AS children
FROM model_catalog
GROUP BY brand
