-- uses: region_mean_values
SELECT * FROM region_mean_values ORDER BY round(mean_zhvi, 6) DESC, region_name LIMIT 15
