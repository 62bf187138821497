-- The series responses that can be read, each with its list of observations.
SELECT payload_id, series_id, fetched_at, observations
FROM (
    SELECT *, coalesce(json_extract(document, '$.observations[*]'), []) AS observations
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM series_payloads WHERE http_status = 200)
    WHERE json_type(document) = 'OBJECT'
      AND coalesce(json_type(document, '$.observations'), 'NULL') IN ('NULL', 'ARRAY')
)
WHERE len(observations) = len(list_filter(observations, lambda entry:
    regexp_full_match(json_extract_string(entry, '$.date'), '\d{4}-\d\d-\d\d')
    AND TRY_CAST(json_extract_string(entry, '$.date') AS DATE) IS NOT NULL))
