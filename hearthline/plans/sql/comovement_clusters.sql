-- uses: metro_correlations
WITH RECURSIVE links AS MATERIALIZED (
    SELECT region_id, peer_id FROM metro_correlations WHERE correlation >= 0.9
), reached (region_id, reached_id) AS (
    SELECT DISTINCT region_id, region_id FROM monthly_values
    UNION
    SELECT reached.region_id, peer_id FROM reached JOIN links ON links.region_id = reached_id
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT region_id, min(reached_id) AS cluster_id FROM reached GROUP BY region_id)
