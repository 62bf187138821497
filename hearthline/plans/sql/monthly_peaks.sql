-- uses: monthly_values
-- Each monthly value with the region's largest so far, and the first month that had it.
SELECT *, min(month_start) OVER (PARTITION BY region_id, peak_value) AS peak_month
FROM (SELECT *, max(zhvi) OVER (PARTITION BY region_id ORDER BY month_no) AS peak_value FROM monthly_values)
