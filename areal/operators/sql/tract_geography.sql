-- Shared steps: scan-line interior point of each tract, brute-force even-odd test of
-- every point against every boundary edge, survey populations and the tract crosswalk.
WITH shape_vertices AS (
    SELECT geoid, part_no, ring_no, generate_subscripts(ring, 1) AS i, unnest(ring) AS p
    FROM (SELECT geoid, part_no, generate_subscripts(part, 1) AS ring_no, unnest(part) AS ring
          FROM (SELECT geoid, generate_subscripts(geometry, 1) AS part_no, unnest(geometry) AS part
                FROM tract_shapes WHERE geometry IS NOT NULL))
), shape_box AS (
    SELECT geoid, min(p.y) AS ymin, max(p.y) AS ymax, (min(p.y) + max(p.y)) / 2 AS mid
    FROM shape_vertices GROUP BY geoid
), scan_line AS (
    SELECT b.geoid,
           (coalesce(max(CASE WHEN v.p.y <= b.mid THEN v.p.y END), b.ymin)
            + coalesce(min(CASE WHEN v.p.y > b.mid THEN v.p.y END), b.ymax)) / 2 AS yl
    FROM shape_box b JOIN shape_vertices v USING (geoid)
    GROUP BY b.geoid, b.ymin, b.ymax, b.mid
), shape_edges AS (
    SELECT a.geoid, a.p.x AS x1, a.p.y AS y1, b.p.x AS x2, b.p.y AS y2
    FROM shape_vertices a JOIN shape_vertices b
      ON a.geoid = b.geoid AND a.part_no = b.part_no AND a.ring_no = b.ring_no AND b.i = a.i + 1
), crossings AS (
    SELECT e.geoid, s.yl, e.x1 + (s.yl - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1) AS x
    FROM shape_edges e JOIN scan_line s USING (geoid)
    WHERE (e.y1 > s.yl) <> (e.y2 > s.yl)
), ranked AS (
    SELECT geoid, yl, x, row_number() OVER (PARTITION BY geoid ORDER BY x) AS k FROM crossings
), spans AS (
    SELECT a.geoid, a.yl, b.x - a.x AS w, (a.x + b.x) / 2 AS mid, a.k
    FROM ranked a JOIN ranked b ON a.geoid = b.geoid AND b.k = a.k + 1
    WHERE a.k % 2 = 1
), tract_points AS (
    SELECT geoid AS tract_fips, arg_min(mid, k) AS point_x, any_value(yl) AS point_y
    FROM (SELECT *, max(w) OVER (PARTITION BY geoid) AS wmax FROM spans) WHERE w = wmax
    GROUP BY geoid
), features AS (
    SELECT row_number() OVER () AS fid, cocnum AS coc_number, cocname AS coc_name,
           CAST(regexp_extract(file_path, '([0-9]+)', 1) AS INTEGER) AS year, geometry
    FROM coc_boundaries WHERE NOT contains(file_path, 'metadata')
), feature_vertices AS (
    SELECT fid, part_no, ring_no, generate_subscripts(ring, 1) AS i, unnest(ring) AS p
    FROM (SELECT fid, part_no, generate_subscripts(part, 1) AS ring_no, unnest(part) AS ring
          FROM (SELECT fid, generate_subscripts(geometry, 1) AS part_no, unnest(geometry) AS part
                FROM features WHERE geometry IS NOT NULL))
), feature_edges AS (
    SELECT a.fid, a.p.x AS x1, a.p.y AS y1, b.p.x AS x2, b.p.y AS y2
    FROM feature_vertices a JOIN feature_vertices b
      ON a.fid = b.fid AND a.part_no = b.part_no AND a.ring_no = b.ring_no AND b.i = a.i + 1
), edge_tests AS (
    SELECT t.tract_fips, e.fid,
           sum(CASE WHEN (e.y1 > t.point_y) <> (e.y2 > t.point_y)
                     AND e.x1 + (t.point_y - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1) > t.point_x
                    THEN 1 ELSE 0 END) AS crossings,
           max(CASE WHEN (e.x2 - e.x1) * (t.point_y - e.y1) - (e.y2 - e.y1) * (t.point_x - e.x1) = 0
                     AND t.point_x BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
                     AND t.point_y BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)
                    THEN 1 ELSE 0 END) AS on_edge
    FROM tract_points t CROSS JOIN feature_edges e
    GROUP BY t.tract_fips, e.fid
), matched AS (
    SELECT x.tract_fips, f.year, f.coc_number, max(f.coc_name) AS coc_name
    FROM edge_tests x JOIN features f USING (fid)
    WHERE x.crossings % 2 = 1 OR x.on_edge = 1
    GROUP BY x.tract_fips, f.year, f.coc_number
), point_years AS (
    SELECT t.tract_fips, y.year FROM tract_points t CROSS JOIN (SELECT DISTINCT year FROM features) y
), tract_regions AS (
    SELECT p.tract_fips, p.year, m.coc_number, m.coc_name
    FROM point_years p LEFT JOIN matched m USING (tract_fips, year)
), tract_pops AS (
    SELECT geoid AS tract_fips, year,
           max(CASE WHEN variable = 'B01003_001' THEN estimate END) AS tract_pop,
           max(CASE WHEN variable = 'B17001_002' THEN estimate END) AS tract_poverty_pop,
           max(CASE WHEN variable = 'B25003_003' THEN estimate END) AS tract_renting_hh
    FROM acs_estimates
    WHERE geography = 'tract' AND TRY_CAST(substr(geoid, 1, 2) AS INTEGER) < 60
      AND variable IN ('B01003_001', 'B17001_002', 'B25003_003')
    GROUP BY geoid, year
), xw_rows AS (
    SELECT p.*, r.coc_number, r.coc_name
    FROM tract_pops p LEFT JOIN tract_regions r USING (tract_fips, year)
), region_totals AS (
    SELECT coc_number, year,
           CASE WHEN count(tract_pop) = count(*) THEN sum(tract_pop) END AS coc_pop,
           coalesce(sum(tract_poverty_pop), 0) AS coc_poverty_pop,
           CASE WHEN count(tract_renting_hh) = count(*) THEN sum(tract_renting_hh) END AS coc_renting_hh
    FROM xw_rows WHERE coc_number IS NOT NULL GROUP BY coc_number, year
), tract_crosswalk AS (
    SELECT x.tract_fips, x.coc_number, x.coc_name, x.year, x.tract_pop, x.tract_poverty_pop,
           x.tract_renting_hh, t.coc_pop, t.coc_poverty_pop, t.coc_renting_hh,
           x.tract_pop / nullif(t.coc_pop, 0) AS pct_coc_pop_from_tract,
           x.tract_renting_hh / nullif(t.coc_renting_hh, 0) AS pct_coc_renting_hh_from_tract
    FROM xw_rows x LEFT JOIN region_totals t ON x.coc_number = t.coc_number AND x.year = t.year
), region_populations AS (
    SELECT coc_number, year, max(coc_pop) AS coc_pop, max(coc_poverty_pop) AS coc_poverty_pop,
           max(coc_poverty_pop) / nullif(max(coc_pop), 0) AS coc_poverty_rate
    FROM tract_crosswalk WHERE coc_number IS NOT NULL GROUP BY coc_number, year
)
, county_pieces AS (
    SELECT substr(tract_fips, 1, 5) AS county_fips, coc_number, year,
           max(coc_name) AS coc_name, max(coc_pop) AS coc_pop, max(coc_renting_hh) AS coc_renting_hh,
           CASE WHEN count(tract_pop) = count(*) THEN sum(tract_pop) END AS county_pop_in_coc,
           CASE WHEN count(tract_renting_hh) = count(*) THEN sum(tract_renting_hh) END
             AS county_renting_hh_in_coc
    FROM tract_crosswalk
    GROUP BY 1, 2, 3
), county_totals AS (
    SELECT county_fips, year,
           CASE WHEN count(county_pop_in_coc) = count(*) THEN sum(county_pop_in_coc) END AS county_pop,
           CASE WHEN count(county_renting_hh_in_coc) = count(*) THEN sum(county_renting_hh_in_coc) END
             AS county_renting_hh
    FROM county_pieces
    GROUP BY 1, 2
)
, county_crosswalk AS (
    SELECT p.county_fips, p.coc_number, p.year, p.coc_name, p.coc_pop, p.coc_renting_hh,
           p.county_pop_in_coc, p.county_renting_hh_in_coc, c.county_pop, c.county_renting_hh,
           p.county_pop_in_coc / nullif(p.coc_pop, 0) AS pct_coc_pop_from_county,
           p.county_renting_hh_in_coc / nullif(p.coc_renting_hh, 0) AS pct_coc_renting_hh_from_county,
           p.county_pop_in_coc / nullif(c.county_pop, 0) AS pct_county_pop_in_coc,
           p.county_renting_hh_in_coc / nullif(c.county_renting_hh, 0) AS pct_county_renting_hh_in_coc
    FROM county_pieces p JOIN county_totals c USING (county_fips, year)
    WHERE p.coc_number IS NOT NULL
)
