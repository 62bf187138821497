-- uses: monthly_growth, clean_series
WITH rates AS (
    SELECT year(obs_date) * 12 + month(obs_date) AS month_no, avg(mortgage30us) AS rate
    FROM clean_series WHERE obs_date IS NOT NULL AND mortgage30us IS NOT NULL GROUP BY 1
), changes AS (
    SELECT later.month_no, later.rate - earlier.rate AS change
    FROM rates AS later JOIN rates AS earlier ON earlier.month_no = later.month_no - 1
)
SELECT region_id, count(*) AS month_count, regr_slope(growth, change) AS slope,
       regr_intercept(growth, change) AS intercept,
       CASE WHEN min(growth) < max(growth) THEN corr(growth, change) ** 2 END AS r_squared
FROM monthly_growth JOIN changes USING (month_no)
GROUP BY region_id
HAVING count(*) >= 36 AND min(change) < max(change)
