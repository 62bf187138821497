SELECT date_trunc('minute', fetched_at) AS minute_start, count(*) AS requests,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS failures,
       count(*) FILTER (http_status = 429) AS throttled,
       count(*) > 120 AS over_limit
FROM series_payloads
GROUP BY 1
