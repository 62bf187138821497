-- uses: affordability_panel
SELECT year, avg(mortgage30us) AS mortgage30us, avg(mspus) AS mspus
FROM affordability_panel
WHERE mortgage30us IS NOT NULL AND mspus IS NOT NULL
GROUP BY year
