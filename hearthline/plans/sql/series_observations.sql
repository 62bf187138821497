-- uses: listed_observations
SELECT payload_id, series_id, obs_date, obs_value FROM listed_observations
