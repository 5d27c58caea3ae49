-- Renter households per county and year.
SELECT geoid AS fips, year, max(estimate) AS renting_households
FROM acs_estimates
WHERE geography = 'county' AND variable = 'B25003_003'
GROUP BY geoid, year
