-- uses: current_observations
SELECT obs_date,
       max(obs_value) FILTER (series_id = 'MSPUS') AS mspus,
       max(obs_value) FILTER (series_id = 'MORTGAGE30US') AS mortgage30us,
       max(obs_value) FILTER (series_id = 'HOUST') AS houst,
       max(obs_value) FILTER (series_id = 'CSUSHPINSA') AS csushpinsa,
       max(obs_value) FILTER (series_id = 'RHORUSQ156N') AS rhorusq156n,
       max(obs_value) FILTER (series_id = 'MSACSR') AS msacsr
FROM current_observations
WHERE series_id IN ('MSPUS', 'MORTGAGE30US', 'HOUST', 'CSUSHPINSA', 'RHORUSQ156N', 'MSACSR')
GROUP BY obs_date
