-- uses: affordability_panel
SELECT (row_number() OVER (ORDER BY price_to_income_ratio DESC, region_name))::INT AS place,
       region_name, price_to_income_ratio AS metric_value
FROM affordability_panel
WHERE year = 2020 AND price_to_income_ratio IS NOT NULL
QUALIFY place <= 10
