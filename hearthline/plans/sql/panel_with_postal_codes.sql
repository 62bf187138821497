-- uses: affordability_panel
SELECT affordability_panel.*, postal_code FROM affordability_panel LEFT JOIN region_codes USING (region_name)
