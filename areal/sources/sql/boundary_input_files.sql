-- Distinct boundary files (.shp or .gdb, outside metadata folders) with the year in their path.
SELECT DISTINCT file_path,
       CASE WHEN length(regexp_extract(file_path, '([0-9]+)', 1)) = 4
            THEN CAST(regexp_extract(file_path, '([0-9]+)', 1) AS INTEGER) END AS year
FROM coc_boundaries
WHERE (suffix(file_path, '.shp') OR suffix(file_path, '.gdb'))
  AND NOT contains(file_path, 'metadata')
