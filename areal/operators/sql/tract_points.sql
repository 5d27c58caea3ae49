-- uses: tract_geography
-- One interior point per non-empty tract polygon.
SELECT tract_fips, point_x, point_y FROM tract_points
