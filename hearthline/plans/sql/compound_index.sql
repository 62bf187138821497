-- uses: scenario_factors
SELECT scenario_id, obs_date, region_name,
       round_even(base_value * product(factor) OVER (PARTITION BY scenario_id ORDER BY obs_date), 0) AS zhvi
FROM scenario_factors JOIN growth_bases USING (scenario_id)
WHERE isfinite(base_value)
