-- uses: merge_override_edits
WITH analyst_overrides AS (SELECT * EXCLUDE (edit_id) FROM merge_override_edits)
SELECT * FROM ({{global_steel_dashboard}})
