-- Housing-unit counts per national tract and year.
SELECT geoid AS fips, year,
       max(CASE WHEN variable = 'B25002_001' THEN estimate END) AS total_housing_units,
       max(CASE WHEN variable = 'B25002_003' THEN estimate END) AS vacant_housing_units,
       max(CASE WHEN variable = 'B25003_003' THEN estimate END) AS occupied_rental_units,
       max(CASE WHEN variable = 'B25004_002' THEN estimate END) AS for_rent,
       max(CASE WHEN variable = 'B25004_003' THEN estimate END) AS rented_not_occupied
FROM acs_estimates
WHERE geography = 'tract' AND TRY_CAST(substr(geoid, 1, 2) AS INTEGER) < 60
  AND variable IN ('B25002_001', 'B25002_003', 'B25003_003', 'B25004_002', 'B25004_003')
GROUP BY geoid, year
