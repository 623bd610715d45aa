-- Every value of the box plots beside its group's quartiles.
-- uses: clean_cars, power_dispersion, sold_with_dealer, dealer_speed
WITH points AS (
    SELECT 'omv_by_brand' AS chart, brand AS group_name, omv AS x FROM clean_cars
    UNION ALL SELECT 'value_by_brand', brand, value FROM clean_cars
    UNION ALL SELECT 'log10_value_by_owners', trunc(no_of_owners)::BIGINT::VARCHAR, log10(value) FROM clean_cars
    UNION ALL SELECT 'power_by_model', model, power FROM power_dispersion
    UNION ALL SELECT 'days_by_company', company, days_to_sell
    FROM sold_with_dealer SEMI JOIN dealer_speed USING (company)
), quartiles AS (
    SELECT
        chart, group_name,
        quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
    FROM points
    GROUP BY ALL
)
SELECT *, x < q1 - 1.5 * (q3 - q1) - 1e-9 OR x > q3 + 1.5 * (q3 - q1) + 1e-9 AS is_outlier
FROM points
JOIN quartiles USING (chart, group_name)
WHERE x IS NOT NULL
