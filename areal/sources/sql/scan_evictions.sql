-- Eviction counts per county and year; repeated rows are copies and collapse.
SELECT DISTINCT geoid AS county_fips, CAST(year AS INTEGER) AS year, evictions, eviction_filings
FROM eviction_counties
