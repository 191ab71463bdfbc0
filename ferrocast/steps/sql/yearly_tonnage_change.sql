-- uses: country_year_facts
SELECT country, year, crude_steel_tons_thousands, forecast_method,
       TRY_CAST(crude_steel_tons_thousands::DECIMAL(24,6)
                - lag(crude_steel_tons_thousands) OVER (PARTITION BY country ORDER BY year) AS DECIMAL(18,6)) AS change
FROM country_year_facts
