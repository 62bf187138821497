-- uses: affordability_panel
WITH regions AS (
    SELECT year, state_fips, price_to_income_ratio AS ratio,
           total_occupied_units::DOUBLE / count(*) OVER (PARTITION BY region_name, year) AS units
    FROM affordability_panel
    WHERE median_household_income > 0 AND median_home_value > 0 AND total_occupied_units > 0
), households AS (
    SELECT year, ratio,
           sum(units * ratio) OVER state / sum(units) OVER state AS state_mean,
           sum(units * ratio) OVER nation / sum(units) OVER nation AS weighted_ratio,
           units * ratio / sum(units * ratio) OVER nation AS share
    FROM regions
    WINDOW state AS (PARTITION BY year, state_fips), nation AS (PARTITION BY year)
)
SELECT year, max(weighted_ratio) AS weighted_ratio, sum(share * ln(ratio / weighted_ratio)) AS inequality,
       sum(share * ln(state_mean / weighted_ratio)) AS between_states,
       sum(share * ln(ratio / state_mean)) AS within_states
FROM households
GROUP BY year
