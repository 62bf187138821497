-- uses: panel_metric_values
SELECT year, metric, direction, place::INT AS place, region_name, metric_value
FROM (
    SELECT *, 'highest' AS direction,
           row_number() OVER (PARTITION BY year, metric ORDER BY metric_value DESC, region_name) AS place
    FROM panel_metric_values
    UNION ALL
    SELECT *, 'lowest', row_number() OVER (PARTITION BY year, metric ORDER BY metric_value, region_name)
    FROM panel_metric_values
)
WHERE place <= 10
