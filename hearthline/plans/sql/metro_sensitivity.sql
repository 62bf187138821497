-- uses: screened_growth
SELECT region_id, metro_id, count(*) AS month_count, regr_slope(growth, rest) AS slope,
       corr(growth, rest) AS correlation
FROM (
    SELECT region_id, metro_id, growth, avg(growth) OVER (
        PARTITION BY metro_id, month_no ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    ) AS rest
    FROM screened_growth JOIN region_codes USING (region_id)
    WHERE metro_id IS NOT NULL
)
WHERE rest IS NOT NULL
GROUP BY region_id, metro_id
HAVING count(*) >= 36 AND min(growth) < max(growth) AND min(rest) < max(rest)
