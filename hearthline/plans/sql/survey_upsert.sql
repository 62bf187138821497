-- uses: delivered_survey_rows
WITH sides AS (
    SELECT is_incoming, region_name, year, arrived_at, payload_id, state_fips,
           nullif(COLUMNS('^(median_.*|.*_units|total_population)$'), -666666666) AS "\1"
    FROM (
        SELECT *, false AS is_incoming, survey_year AS year, loaded_at AS arrived_at, 0 AS payload_id FROM survey_staged
        UNION ALL BY NAME
        SELECT *, true AS is_incoming, fetched_at AS arrived_at FROM delivered_survey_rows
    )
    WHERE region_name IS NOT NULL AND year IS NOT NULL
), latest AS (
    SELECT * EXCLUDE (arrived_at, payload_id) FROM sides
    QUALIFY row_number() OVER (
        PARTITION BY is_incoming, region_name, year
        ORDER BY arrived_at DESC, payload_id DESC, median_household_income DESC NULLS LAST,
                 median_home_value DESC NULLS LAST, median_gross_rent DESC NULLS LAST,
                 total_occupied_units DESC NULLS LAST, owner_occupied_units DESC NULLS LAST,
                 renter_occupied_units DESC NULLS LAST, total_population DESC NULLS LAST,
                 state_fips DESC NULLS LAST) = 1
), versions AS (
    SELECT * EXCLUDE (is_incoming), bool_or(is_incoming) AS is_downloaded, bool_and(is_incoming) AS is_new
    FROM latest GROUP BY ALL
)
SELECT * EXCLUDE (is_downloaded, is_new),
       CASE WHEN count(*) OVER (PARTITION BY region_name, year) = 2 THEN 'updated'
            WHEN is_new THEN 'inserted' ELSE 'unchanged' END AS outcome
FROM versions
QUALIFY row_number() OVER (PARTITION BY region_name, year ORDER BY is_downloaded DESC) = 1
