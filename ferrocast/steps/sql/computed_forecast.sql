-- uses: competing_forecasts
SELECT * FROM competing_forecasts
WHERE method <> 'manual_override'
QUALIFY rank() OVER (PARTITION BY country, year ORDER BY method = 'swip_fallback') = 1
