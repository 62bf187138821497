-- uses: clean_series
SELECT year(obs_date)::INT AS year, avg(mspus) AS mspus, avg(mortgage30us) AS mortgage30us, avg(houst) AS houst,
       avg(csushpinsa) AS csushpinsa, avg(rhorusq156n) AS rhorusq156n, avg(msacsr) AS msacsr
FROM clean_series
WHERE obs_date IS NOT NULL
GROUP BY 1
