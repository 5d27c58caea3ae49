-- uses: tract_geography region_indicators panel_steps
-- Each measure beside the homelessness rate per panel row, nulls kept.
, target_inputs AS (
    SELECT coc_number, coc_name, year, homeless_per_1000_total_pop,
                CAST(overall_homeless AS DOUBLE) AS overall_homeless, CAST(homeless_per_1000_in_poverty AS DOUBLE) AS homeless_per_1000_in_poverty, CAST(coc_pop AS DOUBLE) AS coc_pop, CAST(coc_poverty_pop AS DOUBLE) AS coc_poverty_pop, CAST(coc_poverty_rate AS DOUBLE) AS coc_poverty_rate, CAST(avg_renter_share AS DOUBLE) AS avg_renter_share, CAST(avg_fmr0 AS DOUBLE) AS avg_fmr0, CAST(avg_fmr1 AS DOUBLE) AS avg_fmr1, CAST(avg_fmr2 AS DOUBLE) AS avg_fmr2, CAST(avg_fmr3 AS DOUBLE) AS avg_fmr3, CAST(avg_fmr4 AS DOUBLE) AS avg_fmr4, CAST(pct_coc_na_fmr AS DOUBLE) AS pct_coc_na_fmr, CAST(coc_rent_zillow AS DOUBLE) AS coc_rent_zillow, CAST(coc_share_na_rent_zillow AS DOUBLE) AS coc_share_na_rent_zillow, CAST(share_rent_over_30_pct_inc AS DOUBLE) AS share_rent_over_30_pct_inc, CAST(share_rent_over_50_pct_inc AS DOUBLE) AS share_rent_over_50_pct_inc, CAST(median_rent_burden AS DOUBLE) AS median_rent_burden, CAST(gross_vacancy_rate AS DOUBLE) AS gross_vacancy_rate, CAST(rental_vacancy_rate AS DOUBLE) AS rental_vacancy_rate, CAST(coc_unemployment_rate AS DOUBLE) AS coc_unemployment_rate, CAST(share_na_coc_unemployment_rate AS DOUBLE) AS share_na_coc_unemployment_rate, CAST(shr_hh_with_snap AS DOUBLE) AS shr_hh_with_snap, CAST(shr_hh_with_pub_assist AS DOUBLE) AS shr_hh_with_pub_assist, CAST(shr_hh_with_snap_or_pub_assist AS DOUBLE) AS shr_hh_with_snap_or_pub_assist, CAST(shr_hh_with_ssi AS DOUBLE) AS shr_hh_with_ssi, CAST(shr_with_medicaid AS DOUBLE) AS shr_with_medicaid, CAST(missing_evictions_rate AS DOUBLE) AS missing_evictions_rate, CAST(eviction_filings AS DOUBLE) AS eviction_filings, CAST(evictions AS DOUBLE) AS evictions, CAST(eviction_filing_rate AS DOUBLE) AS eviction_filing_rate, CAST(eviction_rate AS DOUBLE) AS eviction_rate, CAST(household_income AS DOUBLE) AS household_income, CAST(family_income AS DOUBLE) AS family_income, CAST(individual_earnings AS DOUBLE) AS individual_earnings FROM panel
)
SELECT coc_number, coc_name, year, homeless_per_1000_total_pop, variable, value
FROM target_inputs UNPIVOT INCLUDE NULLS (value FOR variable IN (overall_homeless, homeless_per_1000_in_poverty, coc_pop, coc_poverty_pop, coc_poverty_rate, avg_renter_share, avg_fmr0, avg_fmr1, avg_fmr2, avg_fmr3, avg_fmr4, pct_coc_na_fmr, coc_rent_zillow, coc_share_na_rent_zillow, share_rent_over_30_pct_inc, share_rent_over_50_pct_inc, median_rent_burden, gross_vacancy_rate, rental_vacancy_rate, coc_unemployment_rate, share_na_coc_unemployment_rate, shr_hh_with_snap, shr_hh_with_pub_assist, shr_hh_with_snap_or_pub_assist, shr_hh_with_ssi, shr_with_medicaid, missing_evictions_rate, eviction_filings, evictions, eviction_filing_rate, eviction_rate, household_income, family_income, individual_earnings))
