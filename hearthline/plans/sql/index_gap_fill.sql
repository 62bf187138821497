-- uses: monthly_values
SELECT grid.region_id, make_date((grid.month_no - 1) // 12, (grid.month_no - 1) % 12 + 1, 1) AS month_start,
       earlier.zhvi + (later.zhvi - earlier.zhvi) * (grid.month_no - earlier.month_no)
                      / greatest(later.month_no - earlier.month_no, 1) AS zhvi,
       greatest(later.month_no - earlier.month_no - 1, 0)::INT AS gap_months
FROM (
    SELECT region_id, unnest(generate_series(min(month_no), max(month_no))) AS month_no
    FROM monthly_values GROUP BY region_id
) AS grid
ASOF JOIN monthly_values AS earlier ON earlier.region_id = grid.region_id AND grid.month_no >= earlier.month_no
ASOF JOIN monthly_values AS later ON later.region_id = grid.region_id AND grid.month_no <= later.month_no
