-- uses: monthly_growth
-- Monthly growth, less the moves into and out of values that are over twice or under half of most within two months.
WITH slips AS (
    SELECT own.region_id, own.month_no
    FROM monthly_values AS own
    JOIN monthly_values AS near ON near.region_id = own.region_id AND abs(near.month_no - own.month_no) <= 2
    GROUP BY ALL
    HAVING avg((own.zhvi > 2 * near.zhvi)::INT) > 0.5 OR avg((near.zhvi > 2 * own.zhvi)::INT) > 0.5
)
SELECT *
FROM monthly_growth
ANTI JOIN (SELECT region_id, unnest([month_no, month_no + 1]) AS month_no FROM slips) USING (region_id, month_no)
