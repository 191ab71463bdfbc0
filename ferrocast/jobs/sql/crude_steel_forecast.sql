-- uses: competing_forecasts
SELECT * FROM competing_forecasts
QUALIFY rank() OVER (PARTITION BY country, year
                     ORDER BY list_position(['manual_override', 'modeled', 'swip_fallback'], method)) = 1
