-- uses: listed_observations
SELECT series_id, obs_date, obs_value, payload_id
FROM listed_observations
QUALIFY row_number() OVER (
    PARTITION BY series_id, obs_date ORDER BY fetched_at DESC, payload_id DESC, obs_value DESC NULLS LAST) = 1
