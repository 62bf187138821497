-- uses: affordability_panel
WITH quintiles AS (
    SELECT region_name, year, dense_rank() OVER (ORDER BY year) AS survey_no,
           (1 + 5 * (rank() OVER (PARTITION BY year ORDER BY min(price_to_income_ratio)) - 1)
                // count(*) OVER (PARTITION BY year))::INT AS quintile
    FROM affordability_panel WHERE price_to_income_ratio > 0 GROUP BY region_name, year
)
SELECT *, region_count / sum(region_count) OVER (PARTITION BY from_year, from_quintile) AS region_share
FROM (
    SELECT earlier.year AS from_year, later.year AS to_year, earlier.quintile AS from_quintile,
           later.quintile AS to_quintile, count(*) AS region_count
    FROM quintiles AS earlier
    JOIN quintiles AS later ON later.region_name = earlier.region_name AND later.survey_no = earlier.survey_no + 1
    GROUP BY ALL
)
