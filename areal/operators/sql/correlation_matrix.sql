-- uses: tract_geography region_indicators panel_steps
-- Pairwise-complete Pearson correlations of every ordered pair of numeric columns.

, numbered AS (
    SELECT row_number() OVER () AS row_id, CAST(year AS DOUBLE) AS year, CAST(overall_homeless AS DOUBLE) AS overall_homeless, CAST(homeless_per_1000_total_pop AS DOUBLE) AS homeless_per_1000_total_pop, CAST(homeless_per_1000_in_poverty AS DOUBLE) AS homeless_per_1000_in_poverty, CAST(coc_pop AS DOUBLE) AS coc_pop, CAST(coc_poverty_pop AS DOUBLE) AS coc_poverty_pop, CAST(coc_poverty_rate AS DOUBLE) AS coc_poverty_rate, CAST(avg_renter_share AS DOUBLE) AS avg_renter_share, CAST(avg_fmr0 AS DOUBLE) AS avg_fmr0, CAST(avg_fmr1 AS DOUBLE) AS avg_fmr1, CAST(avg_fmr2 AS DOUBLE) AS avg_fmr2, CAST(avg_fmr3 AS DOUBLE) AS avg_fmr3, CAST(avg_fmr4 AS DOUBLE) AS avg_fmr4, CAST(pct_coc_na_fmr AS DOUBLE) AS pct_coc_na_fmr, CAST(coc_rent_zillow AS DOUBLE) AS coc_rent_zillow, CAST(coc_share_na_rent_zillow AS DOUBLE) AS coc_share_na_rent_zillow, CAST(share_rent_over_30_pct_inc AS DOUBLE) AS share_rent_over_30_pct_inc, CAST(share_rent_over_50_pct_inc AS DOUBLE) AS share_rent_over_50_pct_inc, CAST(median_rent_burden AS DOUBLE) AS median_rent_burden, CAST(gross_vacancy_rate AS DOUBLE) AS gross_vacancy_rate, CAST(rental_vacancy_rate AS DOUBLE) AS rental_vacancy_rate, CAST(coc_unemployment_rate AS DOUBLE) AS coc_unemployment_rate, CAST(share_na_coc_unemployment_rate AS DOUBLE) AS share_na_coc_unemployment_rate, CAST(shr_hh_with_snap AS DOUBLE) AS shr_hh_with_snap, CAST(shr_hh_with_pub_assist AS DOUBLE) AS shr_hh_with_pub_assist, CAST(shr_hh_with_snap_or_pub_assist AS DOUBLE) AS shr_hh_with_snap_or_pub_assist, CAST(shr_hh_with_ssi AS DOUBLE) AS shr_hh_with_ssi, CAST(shr_with_medicaid AS DOUBLE) AS shr_with_medicaid, CAST(missing_evictions_rate AS DOUBLE) AS missing_evictions_rate, CAST(eviction_filings AS DOUBLE) AS eviction_filings, CAST(evictions AS DOUBLE) AS evictions, CAST(eviction_rate AS DOUBLE) AS eviction_rate, CAST(household_income AS DOUBLE) AS household_income, CAST(family_income AS DOUBLE) AS family_income, CAST(individual_earnings AS DOUBLE) AS individual_earnings
    FROM panel
), corr_cells AS (
    UNPIVOT numbered ON year, overall_homeless, homeless_per_1000_total_pop, homeless_per_1000_in_poverty, coc_pop, coc_poverty_pop, coc_poverty_rate, avg_renter_share, avg_fmr0, avg_fmr1, avg_fmr2, avg_fmr3, avg_fmr4, pct_coc_na_fmr, coc_rent_zillow, coc_share_na_rent_zillow, share_rent_over_30_pct_inc, share_rent_over_50_pct_inc, median_rent_burden, gross_vacancy_rate, rental_vacancy_rate, coc_unemployment_rate, share_na_coc_unemployment_rate, shr_hh_with_snap, shr_hh_with_pub_assist, shr_hh_with_snap_or_pub_assist, shr_hh_with_ssi, shr_with_medicaid, missing_evictions_rate, eviction_filings, evictions, eviction_rate, household_income, family_income, individual_earnings INTO NAME name VALUE v
), names(name, pos) AS (
    VALUES ('year', 0), ('overall_homeless', 1), ('homeless_per_1000_total_pop', 2), ('homeless_per_1000_in_poverty', 3), ('coc_pop', 4), ('coc_poverty_pop', 5), ('coc_poverty_rate', 6), ('avg_renter_share', 7), ('avg_fmr0', 8), ('avg_fmr1', 9), ('avg_fmr2', 10), ('avg_fmr3', 11), ('avg_fmr4', 12), ('pct_coc_na_fmr', 13), ('coc_rent_zillow', 14), ('coc_share_na_rent_zillow', 15), ('share_rent_over_30_pct_inc', 16), ('share_rent_over_50_pct_inc', 17), ('median_rent_burden', 18), ('gross_vacancy_rate', 19), ('rental_vacancy_rate', 20), ('coc_unemployment_rate', 21), ('share_na_coc_unemployment_rate', 22), ('shr_hh_with_snap', 23), ('shr_hh_with_pub_assist', 24), ('shr_hh_with_snap_or_pub_assist', 25), ('shr_hh_with_ssi', 26), ('shr_with_medicaid', 27), ('missing_evictions_rate', 28), ('eviction_filings', 29), ('evictions', 30), ('eviction_rate', 31), ('household_income', 32), ('family_income', 33), ('individual_earnings', 34)
), pair_values AS (
    SELECT a.name AS x, b.name AS y, a.v AS xv, b.v AS yv
    FROM corr_cells a JOIN corr_cells b ON a.row_id = b.row_id AND a.name <> b.name
), pair_r AS (
    SELECT x, y, CASE WHEN count(*) >= 2 AND var_pop(xv) > 0 AND var_pop(yv) > 0
                      THEN corr(xv, yv) END AS r
    FROM pair_values GROUP BY x, y
), matrix AS (
    SELECT nx.name AS x, ny.name AS y, nx.pos AS xi, ny.pos AS yi,
           CASE WHEN nx.name = ny.name THEN NULL ELSE p.r END AS r
    FROM names nx CROSS JOIN names ny LEFT JOIN pair_r p ON p.x = nx.name AND p.y = ny.name
)
SELECT x, y, r FROM matrix
