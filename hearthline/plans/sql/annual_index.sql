-- uses: clean_index
SELECT region_name, year(obs_date)::INT AS year, avg(zhvi) AS zhvi
FROM clean_index
WHERE region_name IS NOT NULL AND obs_date IS NOT NULL
GROUP BY 1, 2
