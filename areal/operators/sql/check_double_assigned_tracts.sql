-- uses: tract_geography
-- Tract-years assigned to two or more regions with their sorted codes.
SELECT tract_fips, year, CAST(count(*) AS INTEGER) AS n_regions, list_sort(list(coc_number)) AS regions
FROM tract_crosswalk WHERE coc_number IS NOT NULL GROUP BY tract_fips, year HAVING count(*) >= 2
