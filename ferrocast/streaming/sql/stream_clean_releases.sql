WITH indicator_sheet AS (SELECT DISTINCT * EXCLUDE (received_at) FROM indicator_releases)
SELECT * FROM ({{clean_indicators}})
