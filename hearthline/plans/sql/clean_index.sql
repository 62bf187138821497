SELECT DISTINCT region_id, region_name, state_name, size_rank, region_type, obs_date, zhvi
FROM index_staged
WHERE NOT isnan(zhvi)
