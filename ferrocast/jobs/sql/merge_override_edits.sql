WITH winners AS (
    SELECT country, year, crude_steel_tons_thousands, edit_id FROM override_edits
    WHERE country IS NOT NULL AND year IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY country, year ORDER BY edited_at DESC, edit_id DESC) = 1
)
SELECT * FROM winners WHERE crude_steel_tons_thousands IS NOT NULL
UNION ALL BY NAME
SELECT * FROM analyst_overrides ANTI JOIN winners USING (country, year)
