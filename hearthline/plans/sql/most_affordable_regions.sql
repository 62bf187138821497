-- uses: affordability_panel
SELECT (row_number() OVER (ORDER BY price_to_income_ratio, region_name))::INT AS place,
       region_name, price_to_income_ratio AS metric_value
FROM affordability_panel
WHERE year = 2020 AND median_household_income > 0 AND median_home_value > 0
QUALIFY place <= 10
