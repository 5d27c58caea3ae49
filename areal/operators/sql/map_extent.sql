-- Bounding box of every vertex of each boundary year (outside metadata folders) and
-- the centre of that box; a year without vertices has nulls.
WITH features AS (
    SELECT CAST(regexp_extract(file_path, '([0-9]+)', 1) AS INTEGER) AS year, geometry
    FROM coc_boundaries
    WHERE NOT contains(file_path, 'metadata')
), points AS (
    SELECT year, unnest(flatten(flatten(geometry))) AS p
    FROM features
    WHERE geometry IS NOT NULL
)
SELECT y.year, min(p.x) AS xmin, min(p.y) AS ymin, max(p.x) AS xmax, max(p.y) AS ymax,
       (min(p.x) + max(p.x)) / 2 AS center_x, (min(p.y) + max(p.y)) / 2 AS center_y
FROM (SELECT DISTINCT year FROM features) y LEFT JOIN points USING (year)
GROUP BY y.year
