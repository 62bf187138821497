-- uses: delivered_survey_rows
SELECT * EXCLUDE (fetched_at, payload_id),
       round_even(nullif(owner_occupied_units, -666666666)
                  / nullif(nullif(total_occupied_units, -666666666), 0) * 100 * 10, 0) / 10 AS homeownership_rate,
       round_even(nullif(median_home_value, -666666666)
                  / nullif(nullif(median_household_income, -666666666), 0) * 100, 0) / 100 AS price_to_income_ratio
FROM delivered_survey_rows
