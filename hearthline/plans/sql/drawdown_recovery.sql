-- uses: monthly_peaks
WITH troughs AS (
    SELECT region_id, peak_month, peak_value, month_start AS trough_month, zhvi AS trough_value
    FROM monthly_peaks WHERE zhvi < peak_value
    QUALIFY row_number() OVER (PARTITION BY region_id ORDER BY zhvi / peak_value, month_no) = 1
)
SELECT *, date_diff('month', trough_month, recovery_month)::INT AS months_to_recover
FROM (
    SELECT region_id, peak_month, peak_value, trough_month, trough_value,
           min(month_start) FILTER (month_start > trough_month AND zhvi >= peak_value) AS recovery_month
    FROM monthly_values LEFT JOIN troughs USING (region_id) GROUP BY ALL
)
