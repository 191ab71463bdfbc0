-- uses: load_indicator_exports
WITH indicator_sheet AS (FROM load_indicator_exports)
SELECT * FROM ({{clean_indicators}})
