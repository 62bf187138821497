-- uses: listed_observations
-- Each series from 2000 on as its newest response has it, with one number for each date.
SELECT series_id, obs_date, max(obs_value) AS obs_value
FROM listed_observations
WHERE is_newest AND obs_date >= DATE '2000-01-01'
GROUP BY series_id, obs_date
