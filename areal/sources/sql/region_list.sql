-- Code, name and year of every boundary feature outside metadata folders.
SELECT cocnum AS coc_number, cocname AS coc_name,
       CAST(regexp_extract(file_path, '([0-9]+)', 1) AS INTEGER) AS year
FROM coc_boundaries
WHERE NOT contains(file_path, 'metadata')
