-- uses: monthly_values
WITH ratios AS (
    SELECT region_id, month(month_start)::INT AS month_of_year,
           zhvi / (list_sum(around[2:12]) / 12 + (around[1] + around[13]) / 24) AS ratio
    FROM (
        SELECT *, list(zhvi) OVER (PARTITION BY region_id ORDER BY month_no RANGE BETWEEN 6 PRECEDING AND 6 FOLLOWING)
                  AS around
        FROM monthly_values
    )
    WHERE len(around) = 13
)
SELECT region_id, month_of_year, count(*) AS years_used,
       avg(ratio) / avg(avg(ratio)) OVER (PARTITION BY region_id) AS factor
FROM ratios
GROUP BY region_id, month_of_year
QUALIFY count(*) OVER (PARTITION BY region_id) = 12
