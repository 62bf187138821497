-- uses: affordability_panel
SELECT year, round_even(avg(price_to_income_ratio) * 100, 0) / 100 AS price_to_income_ratio,
       round_even(avg(median_home_value) / 1000 * 10, 0) / 10 AS home_value_k,
       round_even(avg(median_household_income) / 1000 * 10, 0) / 10 AS household_income_k,
       round_even(avg(mortgage30us) * 100, 0) / 100 AS mortgage_rate,
       round_even(avg(median_gross_rent), 0)::BIGINT AS gross_rent
FROM (SELECT unnest([2020, 2011]) AS year) LEFT JOIN affordability_panel USING (year)
GROUP BY year
