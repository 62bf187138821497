-- uses: readable_series_payloads, survey_tables, index_file_records
SELECT source_name, download_id, http_status,
       CASE WHEN http_status IS NULL THEN 'no_response' WHEN http_status <> 200 THEN 'http_error'
            WHEN coalesce(body, '') = '' THEN 'empty_body' ELSE 'bad_content' END AS reason
FROM (
    SELECT 'series' AS source_name, payload_id AS download_id, http_status, body FROM series_payloads
    WHERE payload_id NOT IN (SELECT payload_id FROM readable_series_payloads)
    UNION ALL
    SELECT 'survey', payload_id, http_status, body FROM survey_payloads
    WHERE payload_id NOT IN (SELECT payload_id FROM survey_tables WHERE is_readable)
    UNION ALL
    SELECT 'index', file_id, http_status, body FROM index_files
    WHERE file_id NOT IN (SELECT file_id FROM index_file_records WHERE is_readable)
)
