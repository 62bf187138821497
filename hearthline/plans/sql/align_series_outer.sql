-- uses: listed_observations
WITH newest AS (SELECT * FROM listed_observations WHERE is_newest AND obs_date >= DATE '2000-01-01')
SELECT obs_date, mspus, mortgage30us, houst, csushpinsa, rhorusq156n, msacsr
FROM (SELECT obs_date, obs_value AS mspus FROM newest WHERE series_id = 'MSPUS')
FULL JOIN (SELECT obs_date, obs_value AS mortgage30us FROM newest WHERE series_id = 'MORTGAGE30US') USING (obs_date)
FULL JOIN (SELECT obs_date, obs_value AS houst FROM newest WHERE series_id = 'HOUST') USING (obs_date)
FULL JOIN (SELECT obs_date, obs_value AS csushpinsa FROM newest WHERE series_id = 'CSUSHPINSA') USING (obs_date)
FULL JOIN (SELECT obs_date, obs_value AS rhorusq156n FROM newest WHERE series_id = 'RHORUSQ156N') USING (obs_date)
FULL JOIN (SELECT obs_date, obs_value AS msacsr FROM newest WHERE series_id = 'MSACSR') USING (obs_date)
