-- uses: tract_geography
-- Tract-to-region crosswalk with region totals and tract shares.
SELECT * FROM tract_crosswalk
