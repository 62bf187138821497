-- uses: survey_tables, index_file_records
WITH headers AS (
    SELECT 'survey' AS source_name, payload_id AS download_id, header,
           ['NAME', 'state', 'B19013_001E', 'B25077_001E', 'B25064_001E', 'B25003_001E',
            'B25003_002E', 'B25003_003E', 'B01003_001E'] AS expected
    FROM survey_tables
    UNION ALL
    SELECT 'index', file_id,
           list_filter(header, lambda name:
               NOT regexp_full_match(name, '\d{4}-\d\d-\d\d') OR TRY_CAST(name AS DATE) IS NULL),
           ['RegionID', 'RegionName', 'StateName', 'SizeRank', 'RegionType']
    FROM index_file_records WHERE len(periods) > 0
), issues AS (
    SELECT source_name, download_id, 'missing' AS issue,
           unnest(list_filter(expected, lambda name: NOT list_contains(header, name))) AS column_name
    FROM headers
    UNION
    SELECT source_name, download_id, 'unexpected',
           unnest(list_filter(header, lambda name: name <> '' AND NOT list_contains(expected, name)))
    FROM headers
)
SELECT source_name, issue, column_name, count(*) AS downloads, min(download_id) AS first_id FROM issues GROUP BY ALL
