-- Each scenario's growth factor for each date.
SELECT scenario_id, obs_date, product(1 + rate) AS factor
FROM (
    SELECT DISTINCT scenario_id, obs_date, CASE WHEN isfinite(rate) THEN rate ELSE 0 END AS rate
    FROM growth_rates WHERE obs_date IS NOT NULL
)
GROUP BY scenario_id, obs_date
