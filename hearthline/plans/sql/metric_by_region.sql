-- uses: affordability_panel
SELECT region_name, postal_code, price_to_income_ratio AS metric_value
FROM affordability_panel JOIN region_codes USING (region_name)
WHERE year = 2020 AND price_to_income_ratio IS NOT NULL
