-- uses: tract_geography region_indicators panel_steps
-- Count and whole-number percentage of each category and year value, null included.
SELECT variable, value, n,
       CAST(round_even(100 * n / sum(n) OVER (PARTITION BY variable), 0) AS INTEGER) AS percent
FROM (
    SELECT 'coc_category' AS variable, coc_category AS value, count(*) AS n FROM panel GROUP BY 2
    UNION ALL
    SELECT 'year', CAST(year AS VARCHAR), count(*) FROM panel GROUP BY 2
)
