-- uses: affordability_panel
SELECT region_name, avg(zhvi) AS mean_zhvi, max(zhvi) AS highest_zhvi FROM affordability_panel GROUP BY region_name
