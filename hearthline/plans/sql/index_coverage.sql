-- uses: index_gap_fill
SELECT region_id, min(month_start) AS first_month, max(month_start) AS last_month,
       count(*) FILTER (gap_months = 0) AS month_count, count(*) FILTER (gap_months > 0) AS missing_months,
       coalesce(sum(1 / nullif(gap_months, 0)), 0)::BIGINT AS gap_count, max(gap_months) AS longest_gap
FROM index_gap_fill
GROUP BY region_id
