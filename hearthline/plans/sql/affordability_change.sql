-- uses: affordability_panel
SELECT region_name, year, ratio, lag(year) OVER surveys AS previous_year,
       ratio / lag(ratio) OVER surveys AS ratio_vs_previous,
       pow(home_value / lag(home_value) OVER surveys, 1 / (year - lag(year) OVER surveys)) AS value_factor,
       pow(income / lag(income) OVER surveys, 1 / (year - lag(year) OVER surveys)) AS income_factor,
       ratio / first_value(ratio) OVER surveys AS ratio_vs_first
FROM (
    SELECT region_name, year, avg(price_to_income_ratio) AS ratio, avg(median_home_value) AS home_value,
           avg(median_household_income) AS income
    FROM affordability_panel WHERE median_household_income > 0 AND median_home_value > 0 GROUP BY ALL
)
WINDOW surveys AS (PARTITION BY region_name ORDER BY year)
