-- uses: tract_geography
-- Homelessness rates per region and year; populations drive the join, so regions
-- without a count keep null rates.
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
SELECT p.coc_number, p.year, o.count AS overall_homeless,
       o.count / nullif(p.coc_pop, 0) AS homeless_rate_total_pop,
       o.count / nullif(p.coc_poverty_pop, 0) AS homeless_rate_in_poverty,
       (o.count / nullif(p.coc_pop, 0)) * 1000 AS homeless_per_1000_total_pop,
       (o.count / nullif(p.coc_poverty_pop, 0)) * 1000 AS homeless_per_1000_in_poverty
FROM region_populations p
LEFT JOIN (SELECT * FROM long_counts WHERE category = 'Overall Homeless') o USING (coc_number, year)
