-- uses: panel_metric_values, national_trend, top_regions_over_time
WITH years AS (
    SELECT unnest([2010, 2012, 2014, 2016, 2018, 2020, 2022, 2023]) AS year
), counts AS (
    SELECT year || '/' || metric AS setting, count(metric_value) AS ranked, count(postal_code) AS mapped
    FROM (SELECT year, unnest(['price_to_income_ratio', 'median_home_value', 'median_household_income',
                               'homeownership_rate', 'median_gross_rent', 'zhvi']) AS metric FROM years)
    LEFT JOIN panel_metric_values USING (year, metric)
    LEFT JOIN region_codes USING (region_name)
    GROUP BY year, metric
)
SELECT 'year_summary' AS view_name, year::VARCHAR AS setting, 1::BIGINT AS row_count FROM years
UNION ALL SELECT 'metric_by_region', setting, mapped FROM counts
UNION ALL SELECT 'top_regions', setting, least(ranked, 10) FROM counts
UNION ALL SELECT 'national_trend', 'all', count(*) FROM national_trend
UNION ALL SELECT 'top_regions_over_time', 'all', count(*) FROM top_regions_over_time
UNION ALL SELECT 'region_history', 'all', count(*) FROM affordability_panel
