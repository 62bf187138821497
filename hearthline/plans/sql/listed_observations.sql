-- uses: readable_series_payloads
-- Every observation of every readable response, marked by whether its response is the series' newest.
SELECT payload_id, series_id, fetched_at, is_newest, obs_date,
       CASE WHEN regexp_full_match(cell, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                 AND isfinite(TRY_CAST(cell AS DOUBLE)) THEN TRY_CAST(cell AS DOUBLE) END AS obs_value
FROM (
    SELECT *, TRY_CAST(json_extract_string(entry, '$.date') AS DATE) AS obs_date,
           json_extract_string(entry, '$.value') AS cell
    FROM (
        SELECT payload_id, series_id, fetched_at, is_newest, unnest(observations) AS entry
        FROM (
            SELECT *,
                   row_number() OVER (PARTITION BY series_id ORDER BY fetched_at DESC, payload_id DESC) = 1 AS is_newest
            FROM readable_series_payloads
        )
    )
)
