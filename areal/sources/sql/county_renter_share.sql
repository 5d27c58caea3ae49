-- Renter share of households per county and year.
SELECT geoid AS county_fips, year,
       max(CASE WHEN variable = 'B25003_003' THEN estimate END)
         / nullif(max(CASE WHEN variable = 'B25003_001' THEN estimate END), 0) AS share_renters
FROM acs_estimates
WHERE geography = 'county' AND variable IN ('B25003_001', 'B25003_003')
GROUP BY geoid, year
