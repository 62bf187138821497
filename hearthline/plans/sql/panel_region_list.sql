-- uses: affordability_panel
SELECT region_name, row_number() OVER (ORDER BY region_name) AS place,
       min(year) AS first_year, max(year) AS last_year, count(DISTINCT year) AS year_count
FROM affordability_panel
GROUP BY region_name
