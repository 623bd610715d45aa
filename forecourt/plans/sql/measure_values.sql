-- The values whose distributions are charted.
-- uses: clean_cars, sold_with_dealer
SELECT * FROM (
    SELECT 'omv' AS measure, omv AS x FROM clean_cars
    UNION ALL SELECT 'ln_omv', ln(omv) FROM clean_cars WHERE omv > 0
    UNION ALL SELECT 'value', value FROM clean_cars
    UNION ALL SELECT 'log10_value', log10(value) FROM clean_cars
    UNION ALL SELECT 'days_to_sell', days_to_sell FROM sold_with_dealer
)
WHERE x IS NOT NULL
