SELECT * FROM index_staged
ORDER BY region_name, obs_date, region_id, state_name, size_rank, region_type, zhvi, loaded_at
LIMIT 100
