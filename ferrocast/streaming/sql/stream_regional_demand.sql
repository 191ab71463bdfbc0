-- uses: merged_regional_totals
SELECT * EXCLUDE (override_countries) FROM merged_regional_totals
