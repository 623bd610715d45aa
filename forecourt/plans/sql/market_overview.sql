-- Each menu entry's supply and best-selling dealer.
-- uses: model_catalog, model_supply, top_dealer_per_model
SELECT
    model_id, model, brand, coalesce(num_models, 0) AS num_models,
    top_dealer, coalesce(top_dealer_sold, 0) AS top_dealer_sold
FROM model_catalog
LEFT JOIN model_supply USING (model)
LEFT JOIN top_dealer_per_model USING (model)
