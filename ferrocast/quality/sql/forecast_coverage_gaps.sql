-- uses: crude_steel_forecast
WITH countries AS (SELECT country FROM clean_model_params UNION SELECT country FROM crude_steel_forecast),
     missing AS (
    SELECT *, year - row_number() OVER (PARTITION BY country ORDER BY year) AS stretch
    FROM (SELECT country, unnest(range(2003, 2034))::INTEGER AS year FROM countries WHERE country IS NOT NULL)
    ANTI JOIN crude_steel_forecast USING (country, year)
)
SELECT country, min(year) AS first_year, max(year) AS last_year,
       CASE WHEN count(*) = 31 THEN 'all' WHEN first_year = 2003 THEN 'leading'
            WHEN last_year = 2033 THEN 'trailing' ELSE 'inner' END AS gap_kind
FROM missing
GROUP BY country, stretch
