-- Every index download as CSV records, marked by whether it can be read and whether its extract uses it.
WITH split AS (
    SELECT file_id, extract_id, preference,
           regexp_split_to_array(CASE WHEN http_status = 200 THEN body END, '\r?\n') AS lines
    FROM index_files
), parsed AS (
    SELECT *, list_transform(
        list_filter(lines, lambda line, position: position = 1 OR line <> ''),
        lambda line: list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda cell: CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END)) AS records
    FROM split
), judged AS (
    SELECT file_id, extract_id, preference, header, periods, records[2:] AS data_rows,
           coalesce(len(periods) > 0 AND list_contains(header, 'RegionName') AND list_unique(header) = len(header)
                    AND len(periods) = len(list_filter(periods, lambda name:
                        regexp_full_match(name, '\d{4}-\d\d-\d\d') AND TRY_CAST(name AS DATE) IS NOT NULL)),
                    false) AS is_readable
    FROM (SELECT *, records[1] AS header, list_filter(records[1], lambda name: regexp_matches(name, '^\d')) AS periods
          FROM parsed)
)
SELECT *, is_readable AND row_number() OVER (PARTITION BY extract_id, is_readable ORDER BY preference, file_id) = 1
          AS is_chosen
FROM judged
