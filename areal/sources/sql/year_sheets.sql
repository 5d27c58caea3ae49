-- Numeric sheet names of the count workbook ranked in code-point order.
SELECT sheet, CAST(row_number() OVER (ORDER BY sheet) AS INTEGER) AS position
FROM (SELECT DISTINCT sheet FROM pit_cells WHERE TRY_CAST(trim(sheet) AS DOUBLE) IS NOT NULL)
