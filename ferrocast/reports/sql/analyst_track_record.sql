-- uses: computed_forecast, latest_actuals
WITH last_words AS (
    SELECT analyst_id, country, year, crude_steel_tons_thousands AS own FROM override_edits
    QUALIFY row_number() OVER (PARTITION BY analyst_id, country, year ORDER BY edited_at DESC, edit_id DESC) = 1
)
SELECT analyst_id, count(*) AS overrides, count(*) FILTER (abs(own - actual) < abs(computed - actual)) AS improvements,
       sum(abs(own - actual))::DOUBLE / sum(actual) AS override_error,
       sum(abs(computed - actual))::DOUBLE / sum(actual) AS computed_error,
       computed_error - override_error AS value_added
FROM last_words
JOIN (SELECT country, year, min(crude_steel_tons_thousands) AS computed FROM computed_forecast GROUP BY ALL)
     USING (country, year)
JOIN (SELECT country, year, crude_steel_tons_thousands::DECIMAL(24,6) AS actual FROM latest_actuals)
     USING (country, year)
WHERE own IS NOT NULL AND actual > 0
GROUP BY analyst_id
