-- Distinct state codes of the survey extracts below the territory codes.
SELECT DISTINCT substr(geoid, 1, 2) AS state_code
FROM acs_estimates
WHERE TRY_CAST(substr(geoid, 1, 2) AS INTEGER) < 60
