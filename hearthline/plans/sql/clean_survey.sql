SELECT *, round_even(owner_occupied_units / nullif(total_occupied_units, 0) * 100 * 10, 0) / 10 AS homeownership_rate,
       round_even(median_home_value / nullif(median_household_income, 0) * 100, 0) / 100 AS price_to_income_ratio
FROM (
    SELECT DISTINCT region_name, state_fips, survey_year AS year,
           nullif(COLUMNS('^(median_.*|.*_units|total_population)$'), -666666666) AS "\1"
    FROM survey_staged
)
WHERE median_household_income IS NOT NULL AND median_home_value IS NOT NULL
