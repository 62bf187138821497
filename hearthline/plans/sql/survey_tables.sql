-- The successful survey responses that are a non-empty array of arrays, marked by whether they can be read.
WITH documents AS (
    SELECT *, json_extract(CASE WHEN json_valid(body) THEN body END, '$[*]') AS items
    FROM survey_payloads WHERE http_status = 200
), tabular AS (
    SELECT *, list_transform(items, lambda item: json_extract_string(item, '$[*]')) AS records
    FROM documents
    WHERE len(items) > 0 AND len(list_filter(items, lambda item: json_type(item) = 'ARRAY')) = len(items)
)
SELECT payload_id, survey_year, fetched_at, header, records[2:] AS data_rows,
       list_has_all(header, ['B19013_001E', 'B25077_001E', 'B25064_001E', 'B25003_001E',
                             'B25003_002E', 'B25003_003E', 'B01003_001E'])
       AND list_unique(list_transform(header, lambda name: [name])) = len(header)
       AND list_unique(list_transform(records, lambda record: len(record))) = 1 AS is_readable
FROM (SELECT *, records[1] AS header FROM tabular)
