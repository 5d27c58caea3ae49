-- Survey rows whose id length fits their geography, repeated pulls collapsed.
SELECT DISTINCT geoid, name, variable, estimate, moe, CAST(year AS INTEGER) AS year, geography
FROM acs_estimates
WHERE length(geoid) = CASE geography WHEN 'tract' THEN 11 WHEN 'county' THEN 5
                                     WHEN 'county subdivision' THEN 10 END
