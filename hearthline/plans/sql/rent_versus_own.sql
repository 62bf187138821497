-- uses: affordability_panel
SELECT region_name, year, zhvi / (12 * rent) AS price_to_rent, 12 * rent / income AS rent_burden,
       CASE WHEN rate > 0 THEN 0.8 * zhvi * rate / (1 - pow(1 + rate, -360)) END AS payment,
       payment / rent AS payment_to_rent
FROM (
    SELECT region_name, year, zhvi, mortgage30us / 1200 AS rate, avg(median_gross_rent) AS rent,
           avg(median_household_income) AS income
    FROM affordability_panel
    WHERE median_gross_rent > 0 AND median_household_income > 0 AND zhvi > 0 AND isfinite(zhvi)
    GROUP BY ALL
)
