-- uses: release_rows, clean_model_params
SELECT DISTINCT edit_id, release_id, e.country, year, analyst_id, edited_at, published_at
FROM override_edits e
JOIN release_rows r ON r.country = e.country AND r.is_country
JOIN clean_model_params p ON p.country = r.country AND p.indicator_used = r.indicator
WHERE crude_steel_tons_thousands IS NOT NULL AND year BETWEEN 2003 AND 2033
  AND published_at > edited_at AND epoch_us(published_at) - epoch_us(edited_at) <= 720 * 3600e6
