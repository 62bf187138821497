-- uses: clean_survey, annual_index
WITH points AS (
    SELECT region_name, year, avg(median_household_income) AS income, avg(median_home_value) AS home_value
    FROM clean_survey WHERE year IS NOT NULL AND median_household_income > 0 AND median_home_value > 0 GROUP BY ALL
)
SELECT region_name, year, zhvi, income, home_value,
       home_value / income AS price_to_income_ratio, share > 0 AS is_estimated
FROM (
    SELECT annual.*, (annual.year - earlier.year) / greatest(later.year - earlier.year, 1) AS share,
           earlier.income + share * (later.income - earlier.income) AS income,
           earlier.home_value + share * (later.home_value - earlier.home_value) AS home_value
    FROM annual_index AS annual
    ASOF JOIN points AS earlier ON earlier.region_name = annual.region_name AND annual.year >= earlier.year
    ASOF JOIN points AS later ON later.region_name = annual.region_name AND annual.year <= later.year
)
