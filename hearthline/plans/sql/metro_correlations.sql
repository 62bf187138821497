-- uses: monthly_growth
-- By brute force: the correlation of every two regions of a metro that share enough months.
WITH located AS (SELECT region_id, metro_id, month_no, growth FROM monthly_growth JOIN region_codes USING (region_id))
SELECT own.region_id, peer.region_id AS peer_id, count(*) AS shared_months, corr(own.growth, peer.growth) AS correlation
FROM located AS own JOIN located AS peer USING (metro_id, month_no)
WHERE own.region_id <> peer.region_id
GROUP BY own.region_id, peer.region_id
HAVING count(*) >= 36 AND min(own.growth) < max(own.growth) AND min(peer.growth) < max(peer.growth)
