-- uses: monthly_values, ingest_index
SELECT region_id, month_start, coalesce(incoming.zhvi, stored.zhvi) AS zhvi, stored.zhvi AS previous_zhvi,
       CASE WHEN stored.zhvi IS NULL THEN 'inserted' WHEN incoming.zhvi <> stored.zhvi THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM monthly_values AS stored FULL JOIN (
    SELECT region_id, date_trunc('month', obs_date)::DATE AS month_start, max(zhvi) AS zhvi
    FROM ingest_index WHERE region_id IS NOT NULL AND zhvi > 0 GROUP BY 1, 2
) AS incoming USING (region_id, month_start)
