-- uses: tract_geography region_indicators panel_steps
-- Shape and completeness of the panel as statistic and value pairs.
, shape AS (
    SELECT count(*) AS n, count(*) FILTER (WHERE coc_number IS NOT NULL AND coc_name IS NOT NULL AND year IS NOT NULL AND coc_category IS NOT NULL AND overall_homeless IS NOT NULL AND homeless_rate_total_pop IS NOT NULL AND homeless_rate_in_poverty IS NOT NULL AND homeless_per_1000_total_pop IS NOT NULL AND homeless_per_1000_in_poverty IS NOT NULL AND coc_pop IS NOT NULL AND coc_poverty_pop IS NOT NULL AND coc_poverty_rate IS NOT NULL AND avg_renter_share IS NOT NULL AND avg_fmr0 IS NOT NULL AND avg_fmr1 IS NOT NULL AND avg_fmr2 IS NOT NULL AND avg_fmr3 IS NOT NULL AND avg_fmr4 IS NOT NULL AND pct_coc_na_fmr IS NOT NULL AND coc_rent_zillow IS NOT NULL AND coc_share_na_rent_zillow IS NOT NULL AND share_rent_over_30_pct_inc IS NOT NULL AND share_rent_over_50_pct_inc IS NOT NULL AND median_rent_burden IS NOT NULL AND gross_vacancy_rate IS NOT NULL AND rental_vacancy_rate IS NOT NULL AND coc_unemployment_rate IS NOT NULL AND share_na_coc_unemployment_rate IS NOT NULL AND shr_hh_with_snap IS NOT NULL AND shr_hh_with_pub_assist IS NOT NULL AND shr_hh_with_snap_or_pub_assist IS NOT NULL AND shr_hh_with_ssi IS NOT NULL AND shr_with_medicaid IS NOT NULL AND missing_evictions_rate IS NOT NULL AND eviction_filings IS NOT NULL AND evictions IS NOT NULL AND eviction_filing_rate IS NOT NULL AND eviction_rate IS NOT NULL AND household_income IS NOT NULL AND family_income IS NOT NULL AND individual_earnings IS NOT NULL) AS complete,
           count(*) - count(coc_number) AS n_coc_number,
           count(*) - count(coc_name) AS n_coc_name,
           count(*) - count(year) AS n_year,
           count(*) - count(coc_category) AS n_coc_category,
           count(*) - count(overall_homeless) AS n_overall_homeless,
           count(*) - count(homeless_rate_total_pop) AS n_homeless_rate_total_pop,
           count(*) - count(homeless_rate_in_poverty) AS n_homeless_rate_in_poverty,
           count(*) - count(homeless_per_1000_total_pop) AS n_homeless_per_1000_total_pop,
           count(*) - count(homeless_per_1000_in_poverty) AS n_homeless_per_1000_in_poverty,
           count(*) - count(coc_pop) AS n_coc_pop,
           count(*) - count(coc_poverty_pop) AS n_coc_poverty_pop,
           count(*) - count(coc_poverty_rate) AS n_coc_poverty_rate,
           count(*) - count(avg_renter_share) AS n_avg_renter_share,
           count(*) - count(avg_fmr0) AS n_avg_fmr0,
           count(*) - count(avg_fmr1) AS n_avg_fmr1,
           count(*) - count(avg_fmr2) AS n_avg_fmr2,
           count(*) - count(avg_fmr3) AS n_avg_fmr3,
           count(*) - count(avg_fmr4) AS n_avg_fmr4,
           count(*) - count(pct_coc_na_fmr) AS n_pct_coc_na_fmr,
           count(*) - count(coc_rent_zillow) AS n_coc_rent_zillow,
           count(*) - count(coc_share_na_rent_zillow) AS n_coc_share_na_rent_zillow,
           count(*) - count(share_rent_over_30_pct_inc) AS n_share_rent_over_30_pct_inc,
           count(*) - count(share_rent_over_50_pct_inc) AS n_share_rent_over_50_pct_inc,
           count(*) - count(median_rent_burden) AS n_median_rent_burden,
           count(*) - count(gross_vacancy_rate) AS n_gross_vacancy_rate,
           count(*) - count(rental_vacancy_rate) AS n_rental_vacancy_rate,
           count(*) - count(coc_unemployment_rate) AS n_coc_unemployment_rate,
           count(*) - count(share_na_coc_unemployment_rate) AS n_share_na_coc_unemployment_rate,
           count(*) - count(shr_hh_with_snap) AS n_shr_hh_with_snap,
           count(*) - count(shr_hh_with_pub_assist) AS n_shr_hh_with_pub_assist,
           count(*) - count(shr_hh_with_snap_or_pub_assist) AS n_shr_hh_with_snap_or_pub_assist,
           count(*) - count(shr_hh_with_ssi) AS n_shr_hh_with_ssi,
           count(*) - count(shr_with_medicaid) AS n_shr_with_medicaid,
           count(*) - count(missing_evictions_rate) AS n_missing_evictions_rate,
           count(*) - count(eviction_filings) AS n_eviction_filings,
           count(*) - count(evictions) AS n_evictions,
           count(*) - count(eviction_filing_rate) AS n_eviction_filing_rate,
           count(*) - count(eviction_rate) AS n_eviction_rate,
           count(*) - count(household_income) AS n_household_income,
           count(*) - count(family_income) AS n_family_income,
           count(*) - count(individual_earnings) AS n_individual_earnings
    FROM panel
)
SELECT stat, CAST(value AS BIGINT) AS value FROM (
    SELECT 'Rows' AS stat, n AS value FROM shape
    UNION ALL SELECT 'Columns', 41 FROM shape
    UNION ALL SELECT 'Discrete columns', 3 FROM shape
    UNION ALL SELECT 'Continuous columns', 38 FROM shape
    UNION ALL SELECT 'All missing columns', CASE WHEN n_coc_number = n THEN 1 ELSE 0 END + CASE WHEN n_coc_name = n THEN 1 ELSE 0 END + CASE WHEN n_year = n THEN 1 ELSE 0 END + CASE WHEN n_coc_category = n THEN 1 ELSE 0 END + CASE WHEN n_overall_homeless = n THEN 1 ELSE 0 END + CASE WHEN n_homeless_rate_total_pop = n THEN 1 ELSE 0 END + CASE WHEN n_homeless_rate_in_poverty = n THEN 1 ELSE 0 END + CASE WHEN n_homeless_per_1000_total_pop = n THEN 1 ELSE 0 END + CASE WHEN n_homeless_per_1000_in_poverty = n THEN 1 ELSE 0 END + CASE WHEN n_coc_pop = n THEN 1 ELSE 0 END + CASE WHEN n_coc_poverty_pop = n THEN 1 ELSE 0 END + CASE WHEN n_coc_poverty_rate = n THEN 1 ELSE 0 END + CASE WHEN n_avg_renter_share = n THEN 1 ELSE 0 END + CASE WHEN n_avg_fmr0 = n THEN 1 ELSE 0 END + CASE WHEN n_avg_fmr1 = n THEN 1 ELSE 0 END + CASE WHEN n_avg_fmr2 = n THEN 1 ELSE 0 END + CASE WHEN n_avg_fmr3 = n THEN 1 ELSE 0 END + CASE WHEN n_avg_fmr4 = n THEN 1 ELSE 0 END + CASE WHEN n_pct_coc_na_fmr = n THEN 1 ELSE 0 END + CASE WHEN n_coc_rent_zillow = n THEN 1 ELSE 0 END + CASE WHEN n_coc_share_na_rent_zillow = n THEN 1 ELSE 0 END + CASE WHEN n_share_rent_over_30_pct_inc = n THEN 1 ELSE 0 END + CASE WHEN n_share_rent_over_50_pct_inc = n THEN 1 ELSE 0 END + CASE WHEN n_median_rent_burden = n THEN 1 ELSE 0 END + CASE WHEN n_gross_vacancy_rate = n THEN 1 ELSE 0 END + CASE WHEN n_rental_vacancy_rate = n THEN 1 ELSE 0 END + CASE WHEN n_coc_unemployment_rate = n THEN 1 ELSE 0 END + CASE WHEN n_share_na_coc_unemployment_rate = n THEN 1 ELSE 0 END + CASE WHEN n_shr_hh_with_snap = n THEN 1 ELSE 0 END + CASE WHEN n_shr_hh_with_pub_assist = n THEN 1 ELSE 0 END + CASE WHEN n_shr_hh_with_snap_or_pub_assist = n THEN 1 ELSE 0 END + CASE WHEN n_shr_hh_with_ssi = n THEN 1 ELSE 0 END + CASE WHEN n_shr_with_medicaid = n THEN 1 ELSE 0 END + CASE WHEN n_missing_evictions_rate = n THEN 1 ELSE 0 END + CASE WHEN n_eviction_filings = n THEN 1 ELSE 0 END + CASE WHEN n_evictions = n THEN 1 ELSE 0 END + CASE WHEN n_eviction_filing_rate = n THEN 1 ELSE 0 END + CASE WHEN n_eviction_rate = n THEN 1 ELSE 0 END + CASE WHEN n_household_income = n THEN 1 ELSE 0 END + CASE WHEN n_family_income = n THEN 1 ELSE 0 END + CASE WHEN n_individual_earnings = n THEN 1 ELSE 0 END FROM shape
    UNION ALL SELECT 'Total missing values', n_coc_number + n_coc_name + n_year + n_coc_category + n_overall_homeless + n_homeless_rate_total_pop + n_homeless_rate_in_poverty + n_homeless_per_1000_total_pop + n_homeless_per_1000_in_poverty + n_coc_pop + n_coc_poverty_pop + n_coc_poverty_rate + n_avg_renter_share + n_avg_fmr0 + n_avg_fmr1 + n_avg_fmr2 + n_avg_fmr3 + n_avg_fmr4 + n_pct_coc_na_fmr + n_coc_rent_zillow + n_coc_share_na_rent_zillow + n_share_rent_over_30_pct_inc + n_share_rent_over_50_pct_inc + n_median_rent_burden + n_gross_vacancy_rate + n_rental_vacancy_rate + n_coc_unemployment_rate + n_share_na_coc_unemployment_rate + n_shr_hh_with_snap + n_shr_hh_with_pub_assist + n_shr_hh_with_snap_or_pub_assist + n_shr_hh_with_ssi + n_shr_with_medicaid + n_missing_evictions_rate + n_eviction_filings + n_evictions + n_eviction_filing_rate + n_eviction_rate + n_household_income + n_family_income + n_individual_earnings FROM shape
    UNION ALL SELECT 'Complete rows', complete FROM shape
    UNION ALL SELECT 'Total observations', n * 41 FROM shape
)
