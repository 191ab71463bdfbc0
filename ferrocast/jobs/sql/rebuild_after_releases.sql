-- uses: merge_indicator_releases
WITH indicator_sheet AS (SELECT * EXCLUDE (release_id) FROM merge_indicator_releases)
SELECT * FROM ({{global_steel_dashboard}})
