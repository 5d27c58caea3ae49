-- uses: tract_geography region_indicators
-- Per region and year; see the job of the same name.
SELECT * FROM region_evictions
