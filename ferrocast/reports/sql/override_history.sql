SELECT edit_id, country, year, crude_steel_tons_thousands, analyst_id, edited_at AS valid_from,
       lead(edited_at) OVER (PARTITION BY country, year ORDER BY edited_at, edit_id) AS valid_to
FROM (SELECT DISTINCT * FROM override_edits WHERE country IS NOT NULL AND year IS NOT NULL)
QUALIFY crude_steel_tons_thousands IS NOT NULL
