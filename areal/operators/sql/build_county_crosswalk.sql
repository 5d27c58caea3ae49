-- uses: tract_geography
-- County-to-region crosswalk: strict sums per county piece, county totals over all
-- pieces (unassigned included), shares in both directions, unassigned pieces dropped.
SELECT * FROM county_crosswalk
