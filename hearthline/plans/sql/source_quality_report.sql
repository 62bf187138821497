-- uses: clean_series, clean_survey, clean_index
WITH series_rows AS (
    SELECT true AS is_raw, obs_date IS NULL AS is_undated, to_json(staged) AS whole FROM series_staged AS staged
    UNION ALL
    SELECT false, obs_date IS NULL, to_json(cleaned) FROM clean_series AS cleaned
), survey_rows AS (
    SELECT true AS is_raw, * EXCLUDE (loaded_at) FROM survey_staged
    UNION ALL
    SELECT false, * EXCLUDE (homeownership_rate, price_to_income_ratio) FROM clean_survey
), index_rows AS (
    SELECT true AS is_raw, * EXCLUDE (loaded_at) FROM index_staged UNION ALL SELECT false, * FROM clean_index
), findings AS (
    SELECT 'series' AS source_name, is_raw,
           [row_number() OVER (PARTITION BY is_raw, whole) > 1, is_undated] AS violated
    FROM series_rows
    UNION ALL
    SELECT 'survey', is_raw,
           [row_number() OVER (PARTITION BY whole) > 1, region_name IS NULL, median_household_income IS NULL,
            median_home_value IS NULL, median_household_income <= 0, median_home_value <= 0]
           || list_transform([median_household_income, median_home_value, median_gross_rent, total_occupied_units,
                              owner_occupied_units, renter_occupied_units, total_population],
                             lambda measure: measure = -666666666)
    FROM survey_rows AS whole
    UNION ALL
    SELECT 'index', is_raw,
           [row_number() OVER (PARTITION BY whole) > 1, region_name IS NULL, obs_date IS NULL,
            zhvi IS NULL OR isnan(zhvi), zhvi <= 0]
    FROM index_rows AS whole
), checks AS (
    SELECT source_name, unnest(names) AS name, generate_subscripts(names, 1) AS position
    FROM (VALUES
        ('series', ['duplicate *', 'missing obs_date']),
        ('survey', ['duplicate *', 'missing region_name', 'missing median_household_income',
                    'missing median_home_value', 'not_positive median_household_income',
                    'not_positive median_home_value', 'sentinel median_household_income', 'sentinel median_home_value',
                    'sentinel median_gross_rent', 'sentinel total_occupied_units', 'sentinel owner_occupied_units',
                    'sentinel renter_occupied_units', 'sentinel total_population']),
        ('index', ['duplicate *', 'missing region_name', 'missing obs_date', 'missing zhvi', 'not_positive zhvi'])
    ) AS listed (source_name, names)
), violations AS (
    SELECT * FROM (
        SELECT source_name, is_raw, unnest(violated) AS is_violated, generate_subscripts(violated, 1) AS position
        FROM findings
    ) WHERE is_violated
)
SELECT source_name, split_part(name, ' ', 1) AS check_name, split_part(name, ' ', 2) AS column_name,
       count(*) FILTER (is_raw) AS raw_violations, count(*) FILTER (NOT is_raw) AS clean_violations
FROM checks LEFT JOIN violations USING (source_name, position)
GROUP BY source_name, name
