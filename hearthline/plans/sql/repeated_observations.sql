-- uses: listed_observations
SELECT payload_id, series_id, obs_date, count(*) AS copies,
       min(obs_value) AS lowest_value, max(obs_value) AS highest_value
FROM listed_observations
GROUP BY payload_id, series_id, obs_date
HAVING count(*) > 1
