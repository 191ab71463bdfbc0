-- uses: release_rows
WITH successive AS (
    SELECT *, lag(release_id) OVER series AS previous_release_id, lag(figures) OVER series AS previous_figures
    FROM release_rows WHERE is_country
    WINDOW series AS (PARTITION BY location, indicator, sector ORDER BY published_at, release_id)
)
SELECT * FROM (
    SELECT release_id, unnest(range(2003, 2034))::INTEGER AS year, previous_release_id, location, indicator, sector,
           unnest(previous_figures) AS old_value, unnest(figures) AS new_value
    FROM successive WHERE previous_release_id IS NOT NULL)
WHERE old_value IS DISTINCT FROM new_value
