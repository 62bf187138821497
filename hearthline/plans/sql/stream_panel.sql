-- uses: affordability_panel
SELECT * FROM affordability_panel
