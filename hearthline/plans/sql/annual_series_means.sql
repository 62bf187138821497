-- uses: current_observations
SELECT series_id, year(obs_date)::INT AS year, frequency,
       count(*) AS date_count, count(obs_value) AS value_count, avg(obs_value) AS mean_value,
       count(obs_value) >= CASE frequency WHEN 'weekly' THEN 52 WHEN 'monthly' THEN 12
                                          WHEN 'quarterly' THEN 4 WHEN 'annual' THEN 1 END AS is_complete
FROM current_observations LEFT JOIN series_catalog USING (series_id)
GROUP BY series_id, year(obs_date), frequency
