-- uses: monthly_peaks
SELECT region_id, peak_month, peak_value, month_start AS alert_month, zhvi
FROM monthly_peaks
WHERE 10 * zhvi <= 9 * peak_value
QUALIFY row_number() OVER (PARTITION BY region_id, peak_month ORDER BY month_no) = 1
