-- uses: affordability_panel
SELECT check_name, column_name, violations, violations = 0 AS passed
FROM (
    SELECT unnest(['not_empty', 'unique_key', 'not_null', 'positive', 'positive']) AS check_name,
           unnest(['*', '*', 'region_name', 'price_to_income_ratio', 'zhvi']) AS column_name,
           unnest([(count(*) = 0)::BIGINT, count(*) - count(DISTINCT (region_name, year)),
                   count(*) - count(region_name),
                   count(*) FILTER (price_to_income_ratio <= 0), count(*) FILTER (zhvi <= 0)]) AS violations
    FROM affordability_panel
    UNION ALL
    SELECT 'no_sentinel', * FROM (
        UNPIVOT (SELECT count(CASE WHEN COLUMNS(* EXCLUDE (region_name, state_fips)) = -666666666 THEN 1 END)
                 FROM affordability_panel)
        ON COLUMNS(*)
    )
)
