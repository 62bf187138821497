-- uses: national_annual_means, clean_survey, annual_index
SELECT * REPLACE (median_home_value / nullif(median_household_income, 0) AS price_to_income_ratio)
FROM clean_survey JOIN annual_index USING (region_name, year) LEFT JOIN national_annual_means USING (year)
