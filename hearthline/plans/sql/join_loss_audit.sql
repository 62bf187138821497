SELECT region_name, year, coalesce(survey_status, 'absent') AS survey_status,
       coalesce(index_status, 'absent') AS index_status
FROM (
    SELECT region_name, survey_year AS year,
           max(CASE WHEN median_household_income <> -666666666 AND median_home_value <> -666666666 THEN 'usable'
                    ELSE 'unusable' END) AS survey_status
    FROM survey_staged GROUP BY 1, 2
) FULL JOIN (
    SELECT region_name, year(obs_date)::INT AS year,
           max(CASE WHEN NOT isnan(zhvi) THEN 'usable' ELSE 'unusable' END) AS index_status
    FROM index_staged GROUP BY 1, 2
) USING (region_name, year)
WHERE region_name IS NOT NULL AND year IN (SELECT survey_year FROM survey_staged)
  AND (survey_status IS DISTINCT FROM 'usable' OR index_status IS DISTINCT FROM 'usable')
