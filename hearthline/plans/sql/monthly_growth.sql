-- uses: monthly_values
-- The months that follow a month with a value, with that value and the logarithmic growth since.
SELECT later.*, earlier.zhvi AS previous_zhvi, ln(later.zhvi / earlier.zhvi) AS growth
FROM monthly_values AS later
JOIN monthly_values AS earlier ON earlier.region_id = later.region_id AND earlier.month_no = later.month_no - 1
