-- uses: survey_tables
-- The typed data rows of the readable survey responses.
WITH named AS (
    SELECT cells[list_position(header, 'NAME')] AS region_name,
           cells[list_position(header, 'state')] AS state_fips,
           survey_year AS year, fetched_at, payload_id,
           list_transform(
               list_transform(['B19013_001E', 'B25077_001E', 'B25064_001E', 'B25003_001E',
                               'B25003_002E', 'B25003_003E', 'B01003_001E'],
                              lambda code: cells[list_position(header, code)]),
               lambda cell: CASE WHEN regexp_full_match(cell, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                                 THEN TRY_CAST(trunc(TRY_CAST(cell AS DOUBLE)) AS BIGINT) END) AS measures
    FROM (SELECT payload_id, survey_year, fetched_at, header, unnest(data_rows) AS cells
          FROM survey_tables WHERE is_readable)
)
SELECT region_name, state_fips, year,
       measures[1] AS median_household_income, measures[2] AS median_home_value, measures[3] AS median_gross_rent,
       measures[4] AS total_occupied_units, measures[5] AS owner_occupied_units, measures[6] AS renter_occupied_units,
       measures[7] AS total_population, fetched_at, payload_id
FROM named
