-- The finite positive home value that was loaded last, for each region id and calendar month.
SELECT region_id, date_trunc('month', obs_date)::DATE AS month_start, year(obs_date) * 12 + month(obs_date) AS month_no,
       region_name, zhvi
FROM index_staged
WHERE region_id IS NOT NULL AND obs_date IS NOT NULL AND zhvi > 0 AND isfinite(zhvi)
QUALIFY row_number() OVER (
    PARTITION BY region_id, month_start ORDER BY loaded_at DESC, zhvi DESC, region_name DESC NULLS LAST) = 1
