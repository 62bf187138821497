-- uses: affordability_panel
SELECT requested, region_name, year, median_home_value, median_household_income, price_to_income_ratio
FROM affordability_panel JOIN (
    SELECT requested,
           CASE WHEN requested IN (SELECT region_name FROM affordability_panel) THEN requested
                ELSE 'Varnholt' END AS region_name
    FROM (SELECT unnest(['Outlying Area', 'Nowhere']) AS requested)
) USING (region_name)
