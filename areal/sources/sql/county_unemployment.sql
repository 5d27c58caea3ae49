-- January unemployment rate per county and year as a fraction.
WITH lines AS (
    SELECT trim(series_id) AS series, CAST(year AS INTEGER) AS year, trim(period) AS month,
           CASE WHEN trim(value) IN ('-', '') THEN NULL ELSE TRY_CAST(trim(value) AS DOUBLE) END AS value,
           CASE WHEN trim(footnote_codes) <> '' THEN trim(footnote_codes) END AS footnote
    FROM laus_county
    WHERE suffix(trim(series_id), '03') AND year >= 2010
)
SELECT substr(series, 6, 5) AS county_fips, year, max(value) / 100 AS unemployment_rate FROM lines WHERE month = 'M01' GROUP BY 1, 2
