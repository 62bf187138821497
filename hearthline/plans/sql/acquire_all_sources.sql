-- uses: ingest_series, ingest_survey, ingest_index
WITH delivered AS (
    SELECT 'series' AS source_name, count(*) AS row_count, NULL::BIGINT AS region_count,
           count(DISTINCT year(obs_date)) AS year_count, min(obs_date) AS first_date, max(obs_date) AS last_date
    FROM ingest_series
    HAVING 6 = (SELECT count(DISTINCT series_id) FROM readable_series_payloads
                WHERE series_id IN ('MSPUS', 'MORTGAGE30US', 'HOUST', 'CSUSHPINSA', 'RHORUSQ156N', 'MSACSR'))
    UNION ALL
    SELECT 'survey', count(*), count(DISTINCT region_name), count(DISTINCT year), NULL, NULL FROM ingest_survey
    UNION ALL
    SELECT 'index', count(*), count(DISTINCT region_name), count(DISTINCT year(obs_date)), min(obs_date), max(obs_date)
    FROM ingest_index
    HAVING EXISTS (SELECT 1 FROM index_file_records WHERE is_readable)
)
SELECT source_name, CASE WHEN row_count IS NULL THEN 'failed' ELSE 'ok' END AS status,
       row_count, region_count, year_count, first_date, last_date
FROM (SELECT unnest(['series', 'survey', 'index']) AS source_name) LEFT JOIN delivered USING (source_name)
