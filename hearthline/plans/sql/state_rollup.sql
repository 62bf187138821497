-- uses: affordability_panel
WITH weighted AS (
    SELECT *, 1 / count(*) OVER (PARTITION BY region_name, year) AS weight
    FROM affordability_panel LEFT JOIN state_codes USING (state_fips)
    WHERE price_to_income_ratio > 0 AND total_occupied_units > 0 AND owner_occupied_units IS NOT NULL
)
SELECT year, area_level, area_name, count(DISTINCT region_name) AS region_count,
       sum(weight * total_occupied_units) AS households,
       100 * sum(weight * owner_occupied_units) / households AS homeownership_rate,
       sum(weight * total_occupied_units * price_to_income_ratio) / households AS weighted_ratio
FROM (
    SELECT *, unnest(['state', 'division', 'nation']) AS area_level,
           unnest([coalesce(state_name, 'unknown'), coalesce(division, 'unknown'), 'all']) AS area_name
    FROM weighted
)
GROUP BY year, area_level, area_name
