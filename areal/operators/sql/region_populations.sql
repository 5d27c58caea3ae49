-- uses: tract_geography
-- Total and poverty population and poverty rate per region and year.
SELECT * FROM region_populations
