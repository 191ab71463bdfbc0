-- Each release once, read like a row of the indicator sheet.
WITH indicator_sheet AS (SELECT DISTINCT * FROM indicator_releases)
SELECT * FROM ({{sheet_rows}})
