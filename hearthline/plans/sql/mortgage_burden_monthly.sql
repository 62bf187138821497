-- uses: monthly_values, clean_series, clean_survey
WITH rates AS (
    SELECT obs_date, avg(mortgage30us) AS mortgage_rate
    FROM clean_series WHERE obs_date IS NOT NULL AND mortgage30us > 0 GROUP BY obs_date
), incomes AS (
    SELECT region_name, year AS survey_year, avg(median_household_income) AS income
    FROM clean_survey WHERE year IS NOT NULL AND median_household_income > 0 GROUP BY region_name, year
)
SELECT region_id, month_start, monthly_values.region_name, zhvi, mortgage_rate, survey_year, income,
       0.8 * zhvi * (mortgage_rate / 1200) / (1 - pow(1 + mortgage_rate / 1200, -360)) AS payment,
       12 * payment / income AS burden
FROM monthly_values
ASOF LEFT JOIN rates ON last_day(month_start) >= obs_date
ASOF LEFT JOIN incomes ON incomes.region_name = monthly_values.region_name AND year(month_start) >= survey_year
