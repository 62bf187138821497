-- uses: affordability_panel
WITH yearly AS (
    SELECT region_name, year, avg(median_home_value) AS home_value, avg(median_household_income) AS income,
           12 * 0.8 * (mortgage30us / 1200) / (1 - pow(1 + mortgage30us / 1200, -360)) AS cost
    FROM affordability_panel
    WHERE median_household_income > 0 AND median_home_value > 0 AND mortgage30us > 0
    GROUP BY region_name, year, mortgage30us
)
SELECT region_name, year, previous_year, burden, from_values * from_rates * from_incomes AS burden_factor,
       from_values, from_rates, from_incomes
FROM (
    SELECT later.*, earlier.year AS previous_year, later.home_value * later.cost / later.income AS burden,
           later.home_value / earlier.home_value AS from_values, later.cost / earlier.cost AS from_rates,
           earlier.income / later.income AS from_incomes
    FROM yearly AS later
    ASOF JOIN yearly AS earlier ON earlier.region_name = later.region_name AND later.year > earlier.year
)
