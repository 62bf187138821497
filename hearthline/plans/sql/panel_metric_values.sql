-- uses: affordability_panel
-- One row for each panel row and metric that it has a value for.
SELECT * FROM (
    SELECT year, region_name, total_occupied_units,
           unnest(['price_to_income_ratio', 'median_home_value', 'median_household_income',
                   'homeownership_rate', 'median_gross_rent', 'zhvi']) AS metric,
           unnest([price_to_income_ratio, median_home_value, median_household_income,
                   homeownership_rate, median_gross_rent, zhvi]) AS metric_value
    FROM affordability_panel
)
WHERE metric_value IS NOT NULL
