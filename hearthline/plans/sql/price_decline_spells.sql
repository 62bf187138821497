-- uses: monthly_growth
SELECT region_id, min(month_start) AS first_month, max(month_start) AS last_month, count(*)::INT AS month_count,
       arg_min(previous_zhvi, month_no) AS start_value, arg_max(zhvi, month_no) AS end_value
FROM (
    SELECT *, month_no - row_number() OVER (PARTITION BY region_id ORDER BY month_no) AS spell
    FROM monthly_growth WHERE zhvi < previous_zhvi
)
GROUP BY region_id, spell
HAVING count(*) >= 6
