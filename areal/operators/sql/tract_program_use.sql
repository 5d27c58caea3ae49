-- Public programme use counts per national tract and year; Medicaid counts from 2012.
WITH v AS (
    SELECT geoid, year,
           max(CASE WHEN variable = 'B22001_001' THEN estimate END) AS total_hh_snap,
           max(CASE WHEN variable = 'B22001_002' THEN estimate END) AS hh_with_snap,
           max(CASE WHEN variable = 'B19057_001' THEN estimate END) AS total_hh_pub_assist,
           max(CASE WHEN variable = 'B19057_002' THEN estimate END) AS hh_with_pub_assist,
           max(CASE WHEN variable = 'B19058_001' THEN estimate END) AS total_hh_snap_or_pub_assist,
           max(CASE WHEN variable = 'B19058_002' THEN estimate END) AS hh_with_snap_or_pub_assist,
           max(CASE WHEN variable = 'B19056_001' THEN estimate END) AS total_hh_ssi,
           max(CASE WHEN variable = 'B19056_002' THEN estimate END) AS hh_with_ssi,
           max(CASE WHEN variable = 'C27007_006' THEN estimate END) AS total_male_19_64,
           max(CASE WHEN variable = 'C27007_007' THEN estimate END) AS male_19_64_with_medicaid,
           max(CASE WHEN variable = 'C27007_016' THEN estimate END) AS total_female_19_64,
           max(CASE WHEN variable = 'C27007_017' THEN estimate END) AS female_19_64_with_medicaid
    FROM acs_estimates
    WHERE geography = 'tract' AND TRY_CAST(substr(geoid, 1, 2) AS INTEGER) < 60
      AND variable IN ('B22001_001', 'B22001_002', 'B19057_001', 'B19057_002', 'B19058_001',
                       'B19058_002', 'B19056_001', 'B19056_002', 'C27007_006', 'C27007_007',
                       'C27007_016', 'C27007_017')
    GROUP BY geoid, year
)
SELECT geoid AS fips, year, total_hh_snap, hh_with_snap, total_hh_pub_assist, hh_with_pub_assist,
       total_hh_snap_or_pub_assist, hh_with_snap_or_pub_assist, total_hh_ssi, hh_with_ssi,
       CASE WHEN year >= 2012 THEN total_male_19_64 END AS total_male_19_64,
       CASE WHEN year >= 2012 THEN male_19_64_with_medicaid END AS male_19_64_with_medicaid,
       CASE WHEN year >= 2012 THEN total_female_19_64 END AS total_female_19_64,
       CASE WHEN year >= 2012 THEN female_19_64_with_medicaid END AS female_19_64_with_medicaid
FROM v
