-- uses: tract_geography
-- Regions containing each tract point per boundary year; one null row when none.
SELECT tract_fips, year, coc_number, coc_name FROM tract_regions
