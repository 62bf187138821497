-- uses: listed_observations
WITH published AS (
    SELECT series_id, obs_date, fetched_at, payload_id, max(obs_value) AS obs_value
    FROM listed_observations GROUP BY ALL
), changes AS (
    SELECT * FROM published
    WINDOW fetches AS (PARTITION BY series_id, obs_date ORDER BY fetched_at, payload_id)
    QUALIFY row_number() OVER fetches = 1 OR obs_value IS DISTINCT FROM lag(obs_value) OVER fetches
)
SELECT series_id, obs_date, (row_number() OVER versions)::INT AS version_no, obs_value, payload_id,
       fetched_at AS valid_from, lead(fetched_at) OVER versions AS valid_to
FROM changes
WINDOW versions AS (PARTITION BY series_id, obs_date ORDER BY fetched_at, payload_id)
