-- uses: current_observations
WITH means AS (
    SELECT series_id, date_trunc('month', obs_date)::DATE AS known_month, avg(obs_value) AS obs_value
    FROM current_observations WHERE obs_value IS NOT NULL GROUP BY ALL
), grid AS (
    SELECT series_id, unnest(generate_series(min(known_month), max(known_month), INTERVAL 1 MONTH))::DATE AS month_start
    FROM means GROUP BY series_id
)
SELECT grid.series_id, month_start, obs_value, date_diff('month', known_month, month_start)::INT AS months_stale
FROM grid ASOF JOIN means ON grid.series_id = means.series_id AND month_start >= known_month
