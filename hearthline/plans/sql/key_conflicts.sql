-- uses: clean_series, clean_survey, clean_index
SELECT source_name, region_name, period_label, count(*) AS versions
FROM (
    SELECT 'series' AS source_name, '*' AS region_name, obs_date::VARCHAR AS period_label FROM clean_series
    UNION ALL SELECT 'survey', region_name, year::VARCHAR FROM clean_survey
    UNION ALL SELECT 'index', region_name, obs_date::VARCHAR FROM clean_index
)
WHERE region_name IS NOT NULL AND period_label IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
