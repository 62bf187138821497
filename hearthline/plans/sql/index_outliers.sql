-- uses: monthly_values
SELECT region_id, month_start, zhvi, median(zhvi) OVER nearby AS local_median
FROM monthly_values
WINDOW nearby AS (PARTITION BY region_id ORDER BY month_no RANGE BETWEEN 3 PRECEDING AND 3 FOLLOWING)
QUALIFY count(*) OVER nearby >= 5 AND (zhvi > 2 * local_median OR zhvi < local_median / 2)
