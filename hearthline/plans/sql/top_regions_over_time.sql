-- uses: dearest_regions
SELECT year, region_name, zhvi, 1.1 * max(zhvi) OVER () AS axis_max
FROM affordability_panel
WHERE region_name IN (SELECT region_name FROM dearest_regions)
