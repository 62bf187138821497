-- uses: affordability_panel
-- By brute force: every rate is tried.
SELECT region_name, year, home_value, income,
       list_max(list_filter(range(3001), lambda points:
           CASE WHEN points = 0 THEN home_value <= 10.5 * income
                ELSE 12 * (0.8 * home_value * (points / 120000) / (1 - pow(1 + points / 120000, -360))) <= 0.28 * income
           END))::INT AS breakeven_bp,
       mortgage_rate
FROM (
    SELECT region_name, year, mortgage30us AS mortgage_rate, avg(median_home_value) AS home_value,
           avg(median_household_income) AS income
    FROM affordability_panel WHERE median_home_value > 0 AND median_household_income > 0 GROUP BY ALL
)
