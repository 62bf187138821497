SELECT coalesce(state_name, '(unknown)') AS area_name, date_trunc('month', obs_date)::DATE AS month_start,
       count(*) FILTER (is_on_time) AS on_time_rows, count(*) FILTER (NOT is_on_time) AS late_rows,
       avg(zhvi) FILTER (is_on_time) AS mean_zhvi
FROM (
    SELECT * EXCLUDE (loaded_at), bool_or(loaded_at < date_trunc('month', obs_date) + INTERVAL 3 MONTH) AS is_on_time
    FROM index_staged WHERE obs_date IS NOT NULL AND zhvi > 0 AND isfinite(zhvi) GROUP BY ALL
)
GROUP BY 1, 2
