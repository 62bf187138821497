-- uses: affordability_panel
SELECT year, count(*) AS row_count, count(DISTINCT region_name) AS region_count, avg(zhvi) AS mean_zhvi,
       avg(price_to_income_ratio) AS mean_ratio, CASE WHEN year <= 2016 THEN 1 ELSE 2 END AS written_in_run
FROM affordability_panel
GROUP BY year
