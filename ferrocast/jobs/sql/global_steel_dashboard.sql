-- uses: crude_steel_forecast, bof_eaf_forecast, raw_material_demand
WITH combined AS (
    SELECT f.* RENAME (method AS forecast_method), ifnull(region, 'Other') AS region,
           s.* EXCLUDE (country, year, crude_steel_tons_thousands),
           d.* EXCLUDE (country, year, total_crude_steel_thousands_tons, method)
    FROM crude_steel_forecast f
    LEFT JOIN country_regions USING (country)
    LEFT JOIN bof_eaf_forecast s USING (country, year)
    LEFT JOIN raw_material_demand d USING (country, year)
    WHERE country IS NOT NULL
), ordered AS (
    SELECT *, lag(crude_steel_tons_thousands) OVER (
                  PARTITION BY country
                  ORDER BY year, crude_steel_tons_thousands, bof_production, eaf_production, eaf_ratio,
                           iron_ore_demand_thousands_tons, coking_coal_demand_thousands_tons,
                           scrap_demand_thousands_tons)::DECIMAL(24,6) AS earlier
    FROM combined
)
SELECT * EXCLUDE (earlier),
       TRY_CAST(crude_steel_tons_thousands - earlier AS DECIMAL(18,6)) AS year_on_year_change_tons,
       if(earlier > 0, year_on_year_change_tons::DOUBLE / earlier, NULL) AS yoy_growth_rate
FROM ordered
