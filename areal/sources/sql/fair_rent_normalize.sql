-- Typed fair rents per area and year with the row count per year, state and county.
WITH fmr_rows AS (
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
SELECT * FROM fair_rent
