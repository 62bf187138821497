-- uses: clean_series
WITH quarters AS (
    SELECT year(obs_date) * 4 + quarter(obs_date) AS quarter_no, avg(mortgage30us) AS rate, avg(mspus) AS price
    FROM clean_series WHERE obs_date IS NOT NULL GROUP BY 1
), figures AS (
    SELECT 'level' AS basis, * FROM quarters
    UNION ALL
    SELECT 'change', later.quarter_no, later.rate - earlier.rate, later.price / nullif(earlier.price, 0)
    FROM quarters AS later JOIN quarters AS earlier ON earlier.quarter_no = later.quarter_no - 4
), pairs AS (
    SELECT basis, (prices.quarter_no - rates.quarter_no)::INT AS lag_quarters, rates.rate, prices.price
    FROM figures AS prices JOIN figures AS rates USING (basis)
    WHERE rates.rate IS NOT NULL AND prices.price IS NOT NULL
)
SELECT basis, lag_quarters, count(rate) AS pair_count,
       CASE WHEN count(rate) >= 3 AND min(rate) < max(rate) AND min(price) < max(price) THEN corr(rate, price) END
       AS correlation
FROM (SELECT basis, unnest(range(9))::INT AS lag_quarters FROM (SELECT unnest(['level', 'change']) AS basis))
LEFT JOIN pairs USING (basis, lag_quarters)
GROUP BY basis, lag_quarters
