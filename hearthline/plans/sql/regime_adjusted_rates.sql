-- uses: scenario_factors
SELECT scenario_id, obs_date, factor - 1 AS period_rate,
       CASE WHEN year(obs_date) BETWEEN 2004 AND 2006 THEN 2 * period_rate
            WHEN year(obs_date) BETWEEN 2007 AND 2011 THEN -0.003
            WHEN year(obs_date) >= 2020 THEN 2.5 * period_rate ELSE period_rate END AS adjusted_rate
FROM scenario_factors
