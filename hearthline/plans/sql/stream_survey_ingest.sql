-- uses: ingest_survey
SELECT DISTINCT region_name, state_fips, year,
       nullif(COLUMNS('^(median_.*|.*_units|total_population)$'), -666666666) AS "\1",
       homeownership_rate, price_to_income_ratio
FROM ingest_survey
WHERE median_household_income <> -666666666 AND median_home_value <> -666666666
