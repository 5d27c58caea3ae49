-- Rent-burden counts and median burden per national tract and year.
WITH v AS (
    SELECT geoid, year,
           max(CASE WHEN variable = 'B25070_001' THEN estimate END) AS total,
           max(CASE WHEN variable = 'B25070_007' THEN estimate END) AS c30,
           max(CASE WHEN variable = 'B25070_008' THEN estimate END) AS c35,
           max(CASE WHEN variable = 'B25070_009' THEN estimate END) AS c40,
           max(CASE WHEN variable = 'B25070_010' THEN estimate END) AS c50,
           max(CASE WHEN variable = 'B25070_011' THEN estimate END) AS not_computed,
           max(CASE WHEN variable = 'B25071_001' THEN estimate END) AS median_burden
    FROM acs_estimates
    WHERE geography = 'tract' AND TRY_CAST(substr(geoid, 1, 2) AS INTEGER) < 60
      AND (starts_with(variable, 'B25070_') OR variable = 'B25071_001')
      AND variable IN ('B25070_001', 'B25070_007', 'B25070_008', 'B25070_009', 'B25070_010',
                       'B25070_011', 'B25071_001')
    GROUP BY geoid, year
)
SELECT geoid AS tract_fips, year, c30 + c35 + c40 + c50 AS count_30_plus, c50 AS count_50_plus,
       total - not_computed AS total_computed, median_burden / 100 AS median_rent_burden
FROM v
