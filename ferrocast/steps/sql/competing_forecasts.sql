-- uses: forecast_modeled, forecast_fallback
SELECT country, year, crude_steel_tons_thousands, tier AS method
FROM (SELECT *, 'manual_override' AS tier FROM analyst_overrides
      UNION ALL BY NAME SELECT *, 'modeled' AS tier FROM forecast_modeled
      UNION ALL BY NAME SELECT *, 'swip_fallback' AS tier FROM forecast_fallback)
WHERE year BETWEEN 2003 AND 2033 AND crude_steel_tons_thousands IS NOT NULL
