-- uses: monthly_values
SELECT region_id, month_start, zhvi,
       zhvi / max(zhvi) OVER (history RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS month_factor,
       zhvi / max(zhvi) OVER (history RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING) AS year_factor,
       avg(zhvi) OVER (history RANGE 11 PRECEDING) AS trailing_mean,
       (count(*) OVER (history RANGE 11 PRECEDING))::INT AS trailing_months,
       100 * zhvi / first_value(zhvi) OVER history AS rebased
FROM monthly_values
WINDOW history AS (PARTITION BY region_id ORDER BY month_no)
