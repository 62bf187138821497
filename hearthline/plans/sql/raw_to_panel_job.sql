-- uses: ingest_series, stream_survey_ingest, ingest_index
SELECT * REPLACE (median_home_value / nullif(median_household_income, 0) AS price_to_income_ratio)
FROM stream_survey_ingest
JOIN (
    SELECT region_name, year(obs_date)::INT AS year, avg(zhvi) AS zhvi
    FROM (SELECT DISTINCT * FROM ingest_index WHERE zhvi IS NOT NULL) GROUP BY 1, 2
) USING (region_name, year)
LEFT JOIN (
    SELECT year(obs_date)::INT AS year, avg(COLUMNS(* EXCLUDE (obs_date))) FROM ingest_series GROUP BY 1
) USING (year)
