-- uses: regime_adjusted_rates
SELECT scenario_id, obs_date, adjusted_rate,
       round_even(base_value * product(1 + adjusted_rate) OVER (PARTITION BY scenario_id ORDER BY obs_date), 0) AS zhvi
FROM regime_adjusted_rates JOIN growth_bases USING (scenario_id)
WHERE isfinite(base_value)
