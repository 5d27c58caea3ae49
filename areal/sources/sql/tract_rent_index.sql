-- ZIP rents carried to tracts by residential ratio, with the ratio lacking rent.
WITH monthly AS (
    UNPIVOT (SELECT region_name, COLUMNS('^m[0-9]{4}_[0-9]{2}$') FROM zip_rent_index)
    ON COLUMNS('^m[0-9]{4}_[0-9]{2}$') INTO NAME month VALUE rent
), zip_rent AS (
    SELECT CAST(region_name AS VARCHAR) AS zip, CAST(substr(month, 2, 4) AS INTEGER) AS year,
           avg(rent) AS annual_mean_rent
    FROM monthly
    WHERE rent IS NOT NULL AND NOT isnan(rent)
    GROUP BY 1, 2
), links AS (
    SELECT zip, tract AS tract_fips,
           CAST(right(regexp_replace(regexp_extract(file_path, '([^/]*)$', 1), '\.[^.]*$', ''), 4) AS INTEGER) AS year,
           TRY_CAST(trim(res_ratio) AS DOUBLE) AS res_ratio
    FROM tract_zip_links
    WHERE TRY_CAST(trim(res_ratio) AS DOUBLE) > 0
)
SELECT l.year, l.tract_fips,
       sum(z.annual_mean_rent * l.res_ratio)
         / nullif(sum(CASE WHEN z.annual_mean_rent IS NOT NULL THEN l.res_ratio END), 0)
         AS tract_annual_mean_rent,
       coalesce(sum(CASE WHEN z.annual_mean_rent IS NULL THEN l.res_ratio END), 0)
         AS tract_share_na_rent
FROM links l LEFT JOIN zip_rent z ON l.zip = z.zip AND l.year = z.year
GROUP BY l.year, l.tract_fips
