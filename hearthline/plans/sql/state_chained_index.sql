-- uses: monthly_growth
SELECT *, 100 * product(link_factor) OVER (PARTITION BY state_fips ORDER BY month_start) AS index_level
FROM (
    SELECT state_fips, month_start, count(growth) AS matched_regions, coalesce(exp(avg(growth)), 1) AS link_factor
    FROM monthly_values JOIN region_codes USING (region_id) LEFT JOIN monthly_growth USING (region_id, month_start)
    GROUP BY state_fips, month_start
)
