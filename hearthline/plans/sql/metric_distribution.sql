-- uses: panel_metric_values
WITH households AS (
    SELECT year, metric, metric_value FROM panel_metric_values WHERE total_occupied_units > 0
    QUALIFY 2 * sum(total_occupied_units) OVER (PARTITION BY year, metric ORDER BY metric_value)
            >= sum(total_occupied_units) OVER (PARTITION BY year, metric)
)
SELECT * FROM (
    SELECT year, metric, count(*) AS value_count, quantile_cont(metric_value, 0.1) AS p10,
           quantile_cont(metric_value, 0.5) AS p50, quantile_cont(metric_value, 0.9) AS p90
    FROM panel_metric_values GROUP BY year, metric
) LEFT JOIN (
    SELECT year, metric, min(metric_value) AS household_median FROM households GROUP BY year, metric
) USING (year, metric)
