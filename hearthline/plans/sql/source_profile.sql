WITH staged AS (
    SELECT 'series' AS source_name, NULL::VARCHAR AS region_name, year(obs_day) AS year, obs_day
    FROM (SELECT CASE WHEN regexp_full_match(obs_date, '\d{4}-\d\d-\d\d') THEN TRY_CAST(obs_date AS DATE) END AS obs_day
          FROM series_staged)
    UNION ALL SELECT 'survey', region_name, survey_year, NULL FROM survey_staged
    UNION ALL SELECT 'index', region_name, year(obs_date), obs_date FROM index_staged
), labelled AS (
    SELECT *, true AS is_row, unnest([coalesce(year::VARCHAR, 'unknown'), 'all']) AS period_label FROM staged
    UNION ALL BY NAME
    SELECT unnest(['series', 'survey', 'index']) AS source_name, 'all' AS period_label
)
SELECT source_name, period_label, count(is_row) AS row_count,
       CASE WHEN source_name <> 'series' THEN count(DISTINCT region_name) END AS region_count,
       min(obs_day) AS first_date, max(obs_day) AS last_date
FROM labelled
GROUP BY source_name, period_label
