WITH loads AS (
    SELECT region_id, year(obs_date)::INT AS year, month(obs_date) AS month, loaded_at, max(zhvi) AS zhvi
    FROM index_staged WHERE region_id IS NOT NULL AND obs_date IS NOT NULL AND zhvi > 0 AND isfinite(zhvi) GROUP BY ALL
), months AS (
    SELECT year, nullif(arg_max(zhvi, loaded_at) / arg_min(zhvi, loaded_at) - 1, 0) AS revision,
           max(loaded_at)::DATE - min(loaded_at)::DATE AS days_later
    FROM loads GROUP BY region_id, year, month
)
SELECT year, count(*) AS value_count, count(revision) AS revised_count, avg(revision) AS mean_revision,
       avg(abs(revision)) AS mean_revision_size, avg(days_later) FILTER (revision IS NOT NULL) AS mean_days_later
FROM months
GROUP BY year
