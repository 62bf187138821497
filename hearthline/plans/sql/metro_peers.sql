-- uses: metro_correlations
SELECT region_id,
       (row_number() OVER (PARTITION BY region_id ORDER BY round(correlation, 12) DESC, peer_id))::INT AS place,
       peer_id, shared_months, correlation
FROM metro_correlations
QUALIFY place <= 3
