-- uses: tract_geography region_indicators panel_steps
-- The 41-column panel: region list and categories, then the full outer join chain.
SELECT * FROM panel
