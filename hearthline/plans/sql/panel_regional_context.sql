-- uses: affordability_panel, annual_series_means
SELECT * FROM (
    SELECT region_name, year, zhvi, avg(price_to_income_ratio) AS ratio FROM affordability_panel GROUP BY ALL
) LEFT JOIN (
    SELECT region_name, year,
           avg(mean_value) FILTER (indicator_name = 'unemployment_rate') AS unemployment_rate,
           avg(mean_value) FILTER (indicator_name = 'building_permits') AS building_permits,
           avg(mean_value) FILTER (indicator_name = 'vacancy_rate') AS vacancy_rate,
           avg(mean_value) FILTER (indicator_name = 'income_per_head') AS income_per_head,
           avg(mean_value) FILTER (indicator_name = 'active_listings') AS active_listings
    FROM annual_series_means JOIN series_catalog USING (series_id) GROUP BY region_name, year
) USING (region_name, year)
