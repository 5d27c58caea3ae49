-- Shared steps: every region indicator, built on the tract and county crosswalks.
, cells AS (
    SELECT *, CAST(TRY_CAST(trim(sheet) AS DOUBLE) AS INTEGER) AS year
    FROM pit_cells
    WHERE TRY_CAST(trim(sheet) AS DOUBLE) IS NOT NULL
), sheet_rows AS (
    SELECT sheet, row_num,
           max(CASE WHEN header = 'CoC Number' THEN value END) AS num,
           max(CASE WHEN header = 'CoC Name' THEN value END) AS name,
           max(CASE WHEN header = 'CoC Category' THEN value END) AS category
    FROM cells
    GROUP BY sheet, row_num
), long_counts AS (
    SELECT substr(r.num, 1, 6) AS coc_number, r.name AS coc_name, c.year,
           CASE WHEN suffix(c.header, ', ' || CAST(c.year AS VARCHAR))
                THEN left(c.header, length(c.header) - length(', ' || CAST(c.year AS VARCHAR)))
                ELSE c.header END AS category,
           TRY_CAST(trim(c.value) AS DOUBLE) AS count
    FROM cells c JOIN sheet_rows r USING (sheet, row_num)
    WHERE r.name IS NOT NULL AND c.header NOT IN ('CoC Number', 'CoC Name', 'CoC Category')
)
, fmr_rows AS (
    SELECT file_path, row_num,
           max(CASE WHEN starts_with(lower(header), 'fips') AND lower(header) <> 'fips2000' THEN value END) AS fips10,
           max(CASE WHEN lower(header) IN ('fmr0', 'fmr_0') THEN value END) AS f0,
           max(CASE WHEN lower(header) IN ('fmr1', 'fmr_1') THEN value END) AS f1,
           max(CASE WHEN lower(header) IN ('fmr2', 'fmr_2') THEN value END) AS f2,
           max(CASE WHEN lower(header) IN ('fmr3', 'fmr_3') THEN value END) AS f3,
           max(CASE WHEN lower(header) IN ('fmr4', 'fmr_4') THEN value END) AS f4,
           max(CASE WHEN lower(header) = 'state' THEN value END) AS state,
           max(CASE WHEN lower(header) = 'county' THEN value END) AS county,
           max(CASE WHEN lower(header) = 'metro_code' THEN value END) AS metro_code,
           max(CASE WHEN lower(header) = 'areaname' THEN value END) AS areaname,
           max(CASE WHEN lower(header) = 'metro' THEN value END) AS metro,
           CAST(regexp_extract(file_path, '([0-9]+)', 1) AS INTEGER) AS year
    FROM fmr_cells
    GROUP BY file_path, row_num
), fair_rent AS (
    SELECT fips10, year,
           TRY_CAST(trim(f0) AS DOUBLE) AS fmr0, TRY_CAST(trim(f1) AS DOUBLE) AS fmr1,
           TRY_CAST(trim(f2) AS DOUBLE) AS fmr2, TRY_CAST(trim(f3) AS DOUBLE) AS fmr3,
           TRY_CAST(trim(f4) AS DOUBLE) AS fmr4, substr(fips10, 1, 5) AS fips5,
           state, county, metro_code, areaname, metro,
           count(*) OVER (PARTITION BY year, state, county) AS count
    FROM fmr_rows
)
, split_states AS (
    SELECT DISTINCT TRY_CAST(state AS INTEGER) AS s FROM fair_rent WHERE count > 1
), subdivisions AS (
    SELECT geoid AS fips10, year, max(estimate) AS renting_households
    FROM acs_estimates
    WHERE geography = 'county subdivision' AND variable = 'B25003_003'
      AND TRY_CAST(substr(geoid, 1, 2) AS INTEGER) IN (SELECT s FROM split_states)
    GROUP BY geoid, year
)
, monthly AS (
    UNPIVOT (SELECT region_name, COLUMNS('^m[0-9]{4}_[0-9]{2}$') FROM zip_rent_index)
    ON COLUMNS('^m[0-9]{4}_[0-9]{2}$') INTO NAME month VALUE rent
), zip_rent AS (
    SELECT CAST(region_name AS VARCHAR) AS zip, CAST(substr(month, 2, 4) AS INTEGER) AS year,
           avg(rent) AS annual_mean_rent
    FROM monthly
    WHERE rent IS NOT NULL AND NOT isnan(rent)
    GROUP BY 1, 2
), links AS (
    SELECT zip, tract AS tract_fips,
           CAST(right(regexp_replace(regexp_extract(file_path, '([^/]*)$', 1), '\.[^.]*$', ''), 4) AS INTEGER) AS year,
           TRY_CAST(trim(res_ratio) AS DOUBLE) AS res_ratio
    FROM tract_zip_links
    WHERE TRY_CAST(trim(res_ratio) AS DOUBLE) > 0
)

, region_rates AS (
    SELECT p.coc_number, p.year, o.count AS overall_homeless,
           o.count / nullif(p.coc_pop, 0) AS homeless_rate_total_pop,
           o.count / nullif(p.coc_poverty_pop, 0) AS homeless_rate_in_poverty,
           (o.count / nullif(p.coc_pop, 0)) * 1000 AS homeless_per_1000_total_pop,
           (o.count / nullif(p.coc_poverty_pop, 0)) * 1000 AS homeless_per_1000_in_poverty
    FROM region_populations p
    LEFT JOIN (SELECT * FROM long_counts WHERE category = 'Overall Homeless') o USING (coc_number, year)
), county_shares AS (
    SELECT geoid AS county_fips, year,
           max(CASE WHEN variable = 'B25003_003' THEN estimate END)
             / nullif(max(CASE WHEN variable = 'B25003_001' THEN estimate END), 0) AS share_renters
    FROM acs_estimates
    WHERE geography = 'county' AND variable IN ('B25003_001', 'B25003_003')
    GROUP BY geoid, year
), region_renter_share AS (
    SELECT x.coc_number, x.year,
           CASE WHEN max(CASE WHEN s.share_renters IS NOT NULL AND x.pct_coc_pop_from_county IS NULL THEN 1 END) IS NULL
                THEN sum(CASE WHEN s.share_renters IS NOT NULL THEN s.share_renters * x.pct_coc_pop_from_county END)
                     / nullif(sum(CASE WHEN s.share_renters IS NOT NULL THEN x.pct_coc_pop_from_county END), 0) END AS avg_renter_share
    FROM county_crosswalk x LEFT JOIN county_shares s USING (county_fips, year)
    GROUP BY x.coc_number, x.year
), split_rents AS (
    SELECT fips5, year,
           CASE WHEN max(CASE WHEN fmr0 IS NOT NULL AND w IS NULL THEN 1 END) IS NULL
                THEN sum(CASE WHEN fmr0 IS NOT NULL THEN fmr0 * w END)
                     / nullif(sum(CASE WHEN fmr0 IS NOT NULL THEN w END), 0) END AS fmr0,
           CASE WHEN max(CASE WHEN fmr1 IS NOT NULL AND w IS NULL THEN 1 END) IS NULL
                THEN sum(CASE WHEN fmr1 IS NOT NULL THEN fmr1 * w END)
                     / nullif(sum(CASE WHEN fmr1 IS NOT NULL THEN w END), 0) END AS fmr1,
           CASE WHEN max(CASE WHEN fmr2 IS NOT NULL AND w IS NULL THEN 1 END) IS NULL
                THEN sum(CASE WHEN fmr2 IS NOT NULL THEN fmr2 * w END)
                     / nullif(sum(CASE WHEN fmr2 IS NOT NULL THEN w END), 0) END AS fmr2,
           CASE WHEN max(CASE WHEN fmr3 IS NOT NULL AND w IS NULL THEN 1 END) IS NULL
                THEN sum(CASE WHEN fmr3 IS NOT NULL THEN fmr3 * w END)
                     / nullif(sum(CASE WHEN fmr3 IS NOT NULL THEN w END), 0) END AS fmr3,
           CASE WHEN max(CASE WHEN fmr4 IS NOT NULL AND w IS NULL THEN 1 END) IS NULL
                THEN sum(CASE WHEN fmr4 IS NOT NULL THEN fmr4 * w END)
                     / nullif(sum(CASE WHEN fmr4 IS NOT NULL THEN w END), 0) END AS fmr4
    FROM (SELECT f.*, coalesce(s.renting_households, 0) AS w
          FROM fair_rent f LEFT JOIN subdivisions s ON f.fips10 = s.fips10 AND f.year = s.year
          WHERE f.count > 1)
    GROUP BY fips5, year
), county_rents AS (
    SELECT fips5, year, fmr0, fmr1, fmr2, fmr3, fmr4 FROM fair_rent WHERE count = 1
    UNION ALL
    SELECT fips5, year, fmr0, fmr1, fmr2, fmr3, fmr4 FROM split_rents
), region_fair_rent AS (
    SELECT x.coc_number, x.year,
           CASE WHEN max(CASE WHEN r.fmr0 IS NOT NULL AND x.pct_coc_pop_from_county IS NULL THEN 1 END) IS NULL
                THEN sum(CASE WHEN r.fmr0 IS NOT NULL THEN r.fmr0 * x.pct_coc_pop_from_county END)
                     / nullif(sum(CASE WHEN r.fmr0 IS NOT NULL THEN x.pct_coc_pop_from_county END), 0) END AS avg_fmr0,
           CASE WHEN max(CASE WHEN r.fmr1 IS NOT NULL AND x.pct_coc_pop_from_county IS NULL THEN 1 END) IS NULL
                THEN sum(CASE WHEN r.fmr1 IS NOT NULL THEN r.fmr1 * x.pct_coc_pop_from_county END)
                     / nullif(sum(CASE WHEN r.fmr1 IS NOT NULL THEN x.pct_coc_pop_from_county END), 0) END AS avg_fmr1,
           CASE WHEN max(CASE WHEN r.fmr2 IS NOT NULL AND x.pct_coc_pop_from_county IS NULL THEN 1 END) IS NULL
                THEN sum(CASE WHEN r.fmr2 IS NOT NULL THEN r.fmr2 * x.pct_coc_pop_from_county END)
                     / nullif(sum(CASE WHEN r.fmr2 IS NOT NULL THEN x.pct_coc_pop_from_county END), 0) END AS avg_fmr2,
           CASE WHEN max(CASE WHEN r.fmr3 IS NOT NULL AND x.pct_coc_pop_from_county IS NULL THEN 1 END) IS NULL
                THEN sum(CASE WHEN r.fmr3 IS NOT NULL THEN r.fmr3 * x.pct_coc_pop_from_county END)
                     / nullif(sum(CASE WHEN r.fmr3 IS NOT NULL THEN x.pct_coc_pop_from_county END), 0) END AS avg_fmr3,
           CASE WHEN max(CASE WHEN r.fmr4 IS NOT NULL AND x.pct_coc_pop_from_county IS NULL THEN 1 END) IS NULL
                THEN sum(CASE WHEN r.fmr4 IS NOT NULL THEN r.fmr4 * x.pct_coc_pop_from_county END)
                     / nullif(sum(CASE WHEN r.fmr4 IS NOT NULL THEN x.pct_coc_pop_from_county END), 0) END AS avg_fmr4,
           CASE WHEN count(CASE WHEN r.fmr0 IS NULL THEN x.pct_coc_pop_from_county ELSE 0 END) = count(*)
                THEN sum(CASE WHEN r.fmr0 IS NULL THEN x.pct_coc_pop_from_county ELSE 0 END) END AS pct_coc_na_fmr
    FROM county_crosswalk x LEFT JOIN county_rents r ON r.fips5 = x.county_fips AND r.year = x.year
    GROUP BY x.coc_number, x.year
), tract_rent AS (
    SELECT l.year, l.tract_fips,
           CASE WHEN max(CASE WHEN z.annual_mean_rent IS NOT NULL AND l.res_ratio IS NULL THEN 1 END) IS NULL
                THEN sum(CASE WHEN z.annual_mean_rent IS NOT NULL THEN z.annual_mean_rent * l.res_ratio END)
                     / nullif(sum(CASE WHEN z.annual_mean_rent IS NOT NULL THEN l.res_ratio END), 0) END AS tract_annual_mean_rent,
           coalesce(sum(CASE WHEN z.annual_mean_rent IS NULL THEN l.res_ratio END), 0) AS tract_share_na_rent
    FROM links l LEFT JOIN zip_rent z ON l.zip = z.zip AND l.year = z.year
    GROUP BY l.year, l.tract_fips
), assigned_tracts AS (
    SELECT * FROM tract_crosswalk WHERE coc_number IS NOT NULL
), region_rent_index AS (
    SELECT x.coc_number, x.year,
           CASE WHEN max(CASE WHEN t.tract_annual_mean_rent IS NOT NULL AND x.pct_coc_pop_from_tract IS NULL THEN 1 END) IS NULL
                THEN sum(CASE WHEN t.tract_annual_mean_rent IS NOT NULL THEN t.tract_annual_mean_rent * x.pct_coc_pop_from_tract END)
                     / nullif(sum(CASE WHEN t.tract_annual_mean_rent IS NOT NULL THEN x.pct_coc_pop_from_tract END), 0) END AS coc_rent_zillow,
           coalesce(sum(x.pct_coc_pop_from_tract * t.tract_share_na_rent), 0) AS coc_share_na_rent_zillow
    FROM assigned_tracts x LEFT JOIN tract_rent t USING (year, tract_fips)
    GROUP BY x.coc_number, x.year
), burden_v AS (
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
), tract_burden AS (
    SELECT geoid AS tract_fips, year, c30 + c35 + c40 + c50 AS count_30_plus, c50 AS count_50_plus,
           total - not_computed AS total_computed, median_burden / 100 AS median_rent_burden
    FROM burden_v
), region_rent_burden AS (
    SELECT x.coc_number, x.year,
           coalesce(sum(b.count_30_plus), 0) / nullif(coalesce(sum(b.total_computed), 0), 0) AS share_rent_over_30_pct_inc,
           coalesce(sum(b.count_50_plus), 0) / nullif(coalesce(sum(b.total_computed), 0), 0) AS share_rent_over_50_pct_inc,
           CASE WHEN max(CASE WHEN b.median_rent_burden IS NOT NULL AND x.pct_coc_pop_from_tract IS NULL THEN 1 END) IS NULL
                THEN sum(CASE WHEN b.median_rent_burden IS NOT NULL THEN b.median_rent_burden * x.pct_coc_pop_from_tract END)
                     / nullif(sum(CASE WHEN b.median_rent_burden IS NOT NULL THEN x.pct_coc_pop_from_tract END), 0) END AS median_rent_burden
    FROM assigned_tracts x LEFT JOIN tract_burden b USING (tract_fips, year)
    GROUP BY x.coc_number, x.year
), housing AS (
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
), region_vacancy AS (
    SELECT x.coc_number, x.year,
           coalesce(sum(h.vacant_housing_units), 0) / nullif(coalesce(sum(h.total_housing_units), 0), 0) AS gross_vacancy_rate,
           coalesce(sum(h.for_rent), 0) / nullif(coalesce(sum(h.occupied_rental_units), 0) + coalesce(sum(h.for_rent), 0)
                                     + coalesce(sum(h.rented_not_occupied), 0), 0) AS rental_vacancy_rate
    FROM assigned_tracts x LEFT JOIN housing h ON h.fips = x.tract_fips AND h.year = x.year
    GROUP BY x.coc_number, x.year
), unemployment AS (
    SELECT substr(trim(series_id), 6, 5) AS county_fips, year,
           max(CASE WHEN trim(value) IN ('-', '') THEN NULL ELSE TRY_CAST(trim(value) AS DOUBLE) END) / 100
             AS unemployment_rate
    FROM laus_county
    WHERE suffix(trim(series_id), '03') AND year >= 2010 AND trim(period) = 'M01'
    GROUP BY 1, 2
), region_unemployment AS (
    SELECT x.coc_number, x.year,
           CASE WHEN max(CASE WHEN u.unemployment_rate IS NOT NULL AND x.pct_coc_pop_from_county IS NULL THEN 1 END) IS NULL
                THEN sum(CASE WHEN u.unemployment_rate IS NOT NULL THEN u.unemployment_rate * x.pct_coc_pop_from_county END)
                     / nullif(sum(CASE WHEN u.unemployment_rate IS NOT NULL THEN x.pct_coc_pop_from_county END), 0) END AS coc_unemployment_rate,
           CASE WHEN count(CASE WHEN u.unemployment_rate IS NULL THEN x.pct_coc_pop_from_county ELSE 0 END) = count(*)
                THEN sum(CASE WHEN u.unemployment_rate IS NULL THEN x.pct_coc_pop_from_county ELSE 0 END) END AS share_na_coc_unemployment_rate
    FROM county_crosswalk x LEFT JOIN unemployment u USING (county_fips, year)
    GROUP BY x.coc_number, x.year
), program_v AS (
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
), tract_program AS (
    SELECT geoid AS fips, year, total_hh_snap, hh_with_snap, total_hh_pub_assist, hh_with_pub_assist,
           total_hh_snap_or_pub_assist, hh_with_snap_or_pub_assist, total_hh_ssi, hh_with_ssi,
           CASE WHEN year >= 2012 THEN total_male_19_64 END AS total_male_19_64,
           CASE WHEN year >= 2012 THEN male_19_64_with_medicaid END AS male_19_64_with_medicaid,
           CASE WHEN year >= 2012 THEN total_female_19_64 END AS total_female_19_64,
           CASE WHEN year >= 2012 THEN female_19_64_with_medicaid END AS female_19_64_with_medicaid
    FROM program_v
), region_program_use AS (
    SELECT x.coc_number, x.year,
           coalesce(sum(p.hh_with_snap), 0) / nullif(coalesce(sum(p.total_hh_snap), 0), 0) AS shr_hh_with_snap,
           coalesce(sum(p.hh_with_pub_assist), 0) / nullif(coalesce(sum(p.total_hh_pub_assist), 0), 0) AS shr_hh_with_pub_assist,
           coalesce(sum(p.hh_with_snap_or_pub_assist), 0) / nullif(coalesce(sum(p.total_hh_snap_or_pub_assist), 0), 0)
             AS shr_hh_with_snap_or_pub_assist,
           coalesce(sum(p.hh_with_ssi), 0) / nullif(coalesce(sum(p.total_hh_ssi), 0), 0) AS shr_hh_with_ssi,
           (coalesce(sum(p.male_19_64_with_medicaid), 0) + coalesce(sum(p.female_19_64_with_medicaid), 0))
             / nullif(coalesce(sum(p.total_male_19_64), 0) + coalesce(sum(p.total_female_19_64), 0), 0) AS shr_with_medicaid
    FROM assigned_tracts x LEFT JOIN tract_program p ON p.fips = x.tract_fips AND p.year = x.year
    GROUP BY x.coc_number, x.year
), county_evictions AS (
    SELECT DISTINCT geoid AS county_fips, year, evictions, eviction_filings FROM eviction_counties
), eviction_sums AS (
    SELECT x.coc_number, x.year,
           CASE WHEN count(CASE WHEN e.evictions IS NULL THEN x.pct_coc_renting_hh_from_county ELSE 0 END) = count(*)
                THEN sum(CASE WHEN e.evictions IS NULL THEN x.pct_coc_renting_hh_from_county ELSE 0 END) END AS missing_evictions_rate,
           coalesce(sum(e.eviction_filings * x.pct_county_renting_hh_in_coc), 0) AS eviction_filings,
           coalesce(sum(e.evictions * x.pct_county_renting_hh_in_coc), 0) AS evictions,
           max(x.coc_renting_hh) AS renting_hh, count(e.evictions) AS with_data
    FROM county_crosswalk x LEFT JOIN county_evictions e USING (county_fips, year)
    GROUP BY x.coc_number, x.year
), region_evictions AS (
    SELECT coc_number, year, missing_evictions_rate, eviction_filings, evictions,
           CASE WHEN with_data > 0
                THEN eviction_filings / nullif(renting_hh * (1 - missing_evictions_rate), 0) END
             AS eviction_filing_rate,
           CASE WHEN with_data > 0
                THEN evictions / nullif(renting_hh * (1 - missing_evictions_rate), 0) END
             AS eviction_rate
    FROM eviction_sums
), county_income AS (
    SELECT geoid AS county_fips, year,
           max(CASE WHEN variable = 'S1901_C01_012' THEN estimate END) AS household_income,
           max(CASE WHEN variable = 'S1901_C02_012' THEN estimate END) AS family_income,
           max(CASE WHEN variable = 'S2001_C01_002' THEN estimate END) AS individual_earnings
    FROM acs_estimates
    WHERE geography = 'county' AND variable IN ('S1901_C01_012', 'S1901_C02_012', 'S2001_C01_002')
    GROUP BY geoid, year
), region_income AS (
    SELECT x.coc_number, x.year,
           round_even(CASE WHEN max(CASE WHEN i.household_income IS NOT NULL AND x.pct_coc_pop_from_county IS NULL THEN 1 END) IS NULL
                THEN sum(CASE WHEN i.household_income IS NOT NULL THEN i.household_income * x.pct_coc_pop_from_county END)
                     / nullif(sum(CASE WHEN i.household_income IS NOT NULL THEN x.pct_coc_pop_from_county END), 0) END, 0) AS household_income,
           round_even(CASE WHEN max(CASE WHEN i.family_income IS NOT NULL AND x.pct_coc_pop_from_county IS NULL THEN 1 END) IS NULL
                THEN sum(CASE WHEN i.family_income IS NOT NULL THEN i.family_income * x.pct_coc_pop_from_county END)
                     / nullif(sum(CASE WHEN i.family_income IS NOT NULL THEN x.pct_coc_pop_from_county END), 0) END, 0) AS family_income,
           round_even(CASE WHEN max(CASE WHEN i.individual_earnings IS NOT NULL AND x.pct_coc_pop_from_county IS NULL THEN 1 END) IS NULL
                THEN sum(CASE WHEN i.individual_earnings IS NOT NULL THEN i.individual_earnings * x.pct_coc_pop_from_county END)
                     / nullif(sum(CASE WHEN i.individual_earnings IS NOT NULL THEN x.pct_coc_pop_from_county END), 0) END, 0) AS individual_earnings
    FROM county_crosswalk x LEFT JOIN county_income i USING (county_fips, year)
    GROUP BY x.coc_number, x.year
)
