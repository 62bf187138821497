-- uses: affordability_panel
WITH survey_arrivals AS (
    SELECT region_name, survey_year AS year, state_fips,
           nullif(COLUMNS('^(median_.*|.*_units|total_population)$'), -666666666) AS "\1", min(loaded_at) AS arrived_at
    FROM survey_staged
    WHERE median_household_income <> -666666666 AND median_home_value <> -666666666
    GROUP BY ALL
), index_arrivals AS (
    SELECT * EXCLUDE (loaded_at), year(obs_date)::INT AS year, min(loaded_at) AS arrived_at
    FROM index_staged WHERE NOT isnan(zhvi) GROUP BY ALL
), sides AS (
    SELECT region_name, year, min(arrived_at) AS began_at, max(arrived_at) AS grew_at FROM survey_arrivals GROUP BY ALL
    UNION ALL
    SELECT region_name, year, min(arrived_at), max(arrived_at) FROM index_arrivals GROUP BY ALL
)
SELECT * FROM affordability_panel JOIN (
    SELECT region_name, year,
           CASE WHEN max(began_at) >= TIMESTAMP '2024-01-01' THEN 'inserted'
                WHEN max(grew_at) >= TIMESTAMP '2024-01-01' THEN 'updated' ELSE 'unchanged' END AS outcome
    FROM sides GROUP BY region_name, year
) USING (region_name, year)
