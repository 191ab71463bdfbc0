-- uses: merge_indicator_releases, merge_override_edits
WITH indicator_sheet AS (SELECT * EXCLUDE (release_id) FROM merge_indicator_releases),
     analyst_overrides AS (SELECT * EXCLUDE (edit_id) FROM merge_override_edits)
SELECT * FROM ({{country_year_facts}})
