-- uses: load_indicator_exports, load_model_exports
WITH indicator_sheet AS (SELECT * EXCLUDE (file_name) FROM load_indicator_exports),
     model_sheet AS (SELECT * EXCLUDE (file_name) FROM load_model_exports)
SELECT * FROM ({{global_steel_dashboard}})
