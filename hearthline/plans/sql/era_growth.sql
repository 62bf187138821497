-- uses: monthly_values
WITH annual AS (SELECT region_id, year(month_start) AS year, avg(zhvi) AS zhvi FROM monthly_values GROUP BY 1, 2)
SELECT *, median(yearly_factor) OVER (PARTITION BY era) AS era_median
FROM (
    SELECT opening.region_id, era, opening.zhvi AS start_value, closing.zhvi AS end_value,
           pow(closing.zhvi / opening.zhvi, 1 / (last_year - first_year + 1)) AS yearly_factor
    FROM (VALUES ('boom', 2004, 2006), ('bust', 2007, 2011), ('recovery', 2012, 2019), ('surge', 2020, 2024))
         AS eras (era, first_year, last_year)
    JOIN annual AS opening ON opening.year = first_year - 1
    JOIN annual AS closing ON closing.year = last_year AND closing.region_id = opening.region_id
)
