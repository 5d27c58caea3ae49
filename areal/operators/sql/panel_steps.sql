-- Shared steps: the 41-column panel as the chain of full outer joins, keys merged.

, region_list AS (
    SELECT cocnum AS coc_number, cocname AS coc_name,
           CAST(regexp_extract(file_path, '([0-9]+)', 1) AS INTEGER) AS year
    FROM coc_boundaries WHERE NOT contains(file_path, 'metadata')
), region_categories AS (
    SELECT substr(num, 1, 6) AS coc_number, category AS coc_category
    FROM sheet_rows
    WHERE name IS NOT NULL AND category IS NOT NULL
      AND substr(num, 1, 2) NOT IN ('GU', 'MP', 'VI', 'PR') AND substr(num, 1, 6) <> 'MO-604a'
), panel_0 AS (
    SELECT coalesce(l.coc_number, c.coc_number) AS coc_number, l.coc_name, l.year, c.coc_category
    FROM region_list l FULL JOIN region_categories c ON l.coc_number = c.coc_number
), panel_1 AS (
    SELECT coalesce(a.coc_number, b.coc_number) AS coc_number, coalesce(a.year, b.year) AS year,
           a.* EXCLUDE (coc_number, year), b.* EXCLUDE (coc_number, year)
    FROM panel_0 a FULL JOIN region_rates b ON a.coc_number = b.coc_number AND a.year = b.year
)
, panel_2 AS (
    SELECT coalesce(a.coc_number, b.coc_number) AS coc_number, coalesce(a.year, b.year) AS year,
           a.* EXCLUDE (coc_number, year), b.* EXCLUDE (coc_number, year)
    FROM panel_1 a FULL JOIN region_populations b ON a.coc_number = b.coc_number AND a.year = b.year
)
, panel_3 AS (
    SELECT coalesce(a.coc_number, b.coc_number) AS coc_number, coalesce(a.year, b.year) AS year,
           a.* EXCLUDE (coc_number, year), b.* EXCLUDE (coc_number, year)
    FROM panel_2 a FULL JOIN region_renter_share b ON a.coc_number = b.coc_number AND a.year = b.year
)
, panel_4 AS (
    SELECT coalesce(a.coc_number, b.coc_number) AS coc_number, coalesce(a.year, b.year) AS year,
           a.* EXCLUDE (coc_number, year), b.* EXCLUDE (coc_number, year)
    FROM panel_3 a FULL JOIN region_fair_rent b ON a.coc_number = b.coc_number AND a.year = b.year
)
, panel_5 AS (
    SELECT coalesce(a.coc_number, b.coc_number) AS coc_number, coalesce(a.year, b.year) AS year,
           a.* EXCLUDE (coc_number, year), b.* EXCLUDE (coc_number, year)
    FROM panel_4 a FULL JOIN region_rent_index b ON a.coc_number = b.coc_number AND a.year = b.year
)
, panel_6 AS (
    SELECT coalesce(a.coc_number, b.coc_number) AS coc_number, coalesce(a.year, b.year) AS year,
           a.* EXCLUDE (coc_number, year), b.* EXCLUDE (coc_number, year)
    FROM panel_5 a FULL JOIN region_rent_burden b ON a.coc_number = b.coc_number AND a.year = b.year
)
, panel_7 AS (
    SELECT coalesce(a.coc_number, b.coc_number) AS coc_number, coalesce(a.year, b.year) AS year,
           a.* EXCLUDE (coc_number, year), b.* EXCLUDE (coc_number, year)
    FROM panel_6 a FULL JOIN region_vacancy b ON a.coc_number = b.coc_number AND a.year = b.year
)
, panel_8 AS (
    SELECT coalesce(a.coc_number, b.coc_number) AS coc_number, coalesce(a.year, b.year) AS year,
           a.* EXCLUDE (coc_number, year), b.* EXCLUDE (coc_number, year)
    FROM panel_7 a FULL JOIN region_unemployment b ON a.coc_number = b.coc_number AND a.year = b.year
)
, panel_9 AS (
    SELECT coalesce(a.coc_number, b.coc_number) AS coc_number, coalesce(a.year, b.year) AS year,
           a.* EXCLUDE (coc_number, year), b.* EXCLUDE (coc_number, year)
    FROM panel_8 a FULL JOIN region_program_use b ON a.coc_number = b.coc_number AND a.year = b.year
)
, panel_10 AS (
    SELECT coalesce(a.coc_number, b.coc_number) AS coc_number, coalesce(a.year, b.year) AS year,
           a.* EXCLUDE (coc_number, year), b.* EXCLUDE (coc_number, year)
    FROM panel_9 a FULL JOIN region_evictions b ON a.coc_number = b.coc_number AND a.year = b.year
)
, panel_11 AS (
    SELECT coalesce(a.coc_number, b.coc_number) AS coc_number, coalesce(a.year, b.year) AS year,
           a.* EXCLUDE (coc_number, year), b.* EXCLUDE (coc_number, year)
    FROM panel_10 a FULL JOIN region_income b ON a.coc_number = b.coc_number AND a.year = b.year
)
, panel AS (
    SELECT coc_number, coc_name, year, coc_category, overall_homeless, homeless_rate_total_pop, homeless_rate_in_poverty, homeless_per_1000_total_pop, homeless_per_1000_in_poverty, coc_pop, coc_poverty_pop, coc_poverty_rate, avg_renter_share, avg_fmr0, avg_fmr1, avg_fmr2, avg_fmr3, avg_fmr4, pct_coc_na_fmr, coc_rent_zillow, coc_share_na_rent_zillow, share_rent_over_30_pct_inc, share_rent_over_50_pct_inc, median_rent_burden, gross_vacancy_rate, rental_vacancy_rate, coc_unemployment_rate, share_na_coc_unemployment_rate, shr_hh_with_snap, shr_hh_with_pub_assist, shr_hh_with_snap_or_pub_assist, shr_hh_with_ssi, shr_with_medicaid, missing_evictions_rate, eviction_filings, evictions, eviction_filing_rate, eviction_rate, household_income, family_income, individual_earnings
    FROM panel_11
)
