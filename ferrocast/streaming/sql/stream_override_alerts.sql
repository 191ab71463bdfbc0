-- uses: forecast_modeled
SELECT DISTINCT edit_id, country, year, analyst_id, edited_at, crude_steel_tons_thousands AS override_tons,
       modeled_tons, (override_tons::DECIMAL(24,6) - modeled_tons)::DOUBLE / modeled_tons AS deviation
FROM override_edits
JOIN (SELECT country, year, min(crude_steel_tons_thousands) AS modeled_tons FROM forecast_modeled GROUP BY ALL)
     USING (country, year)
WHERE modeled_tons > 0 AND 4 * abs(override_tons::DECIMAL(24,6) - modeled_tons) > modeled_tons
