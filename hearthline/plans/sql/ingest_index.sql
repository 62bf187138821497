-- uses: index_file_records
WITH lines AS (
    SELECT header, cells, list_transform(['RegionID', 'RegionName', 'StateName', 'SizeRank', 'RegionType'],
                                         lambda name: nullif(cells[list_position(header, name)], '')) AS about
    FROM (SELECT header, unnest(data_rows) AS cells FROM index_file_records WHERE is_chosen)
)
SELECT CASE WHEN regexp_full_match(about[1], '\s*[+-]?\d+\s*') THEN TRY_CAST(about[1] AS BIGINT) END AS region_id,
       about[2] AS region_name, about[3] AS state_name,
       CASE WHEN regexp_full_match(about[4], '\s*[+-]?\d+\s*') THEN TRY_CAST(about[4] AS INT) END AS size_rank,
       about[5] AS region_type, TRY_CAST(name AS DATE) AS obs_date,
       CASE WHEN regexp_full_match(cell, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                 AND isfinite(TRY_CAST(cell AS DOUBLE)) THEN TRY_CAST(cell AS DOUBLE) END AS zhvi
FROM (SELECT about, unnest(header) AS name, unnest(cells) AS cell FROM lines)
WHERE regexp_matches(name, '^\d') AND name >= '2000'
