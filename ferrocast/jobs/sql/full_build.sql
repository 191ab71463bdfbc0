-- uses: global_steel_dashboard
WITH stored(table_name, country, measure) AS (
    SELECT 'clean_indicators', country, value FROM clean_indicators
    UNION ALL SELECT 'clean_model_params', country, slope FROM clean_model_params
    UNION ALL SELECT 'clean_eaf_ratios', country, eaf_ratio_pct FROM clean_eaf_ratios
    UNION ALL SELECT 'forecast_modeled', country, crude_steel_tons_thousands FROM forecast_modeled
    UNION ALL SELECT 'forecast_fallback', country, crude_steel_tons_thousands FROM forecast_fallback
    UNION ALL SELECT 'crude_steel_forecast', country, crude_steel_tons_thousands FROM crude_steel_forecast
    UNION ALL SELECT 'bof_eaf_forecast', country, eaf_production FROM bof_eaf_forecast
    UNION ALL SELECT 'raw_material_demand', country, iron_ore_demand_thousands_tons FROM raw_material_demand
    UNION ALL SELECT 'global_steel_dashboard', country, year_on_year_change_tons FROM global_steel_dashboard
), layers(layer, table_name) AS (
    SELECT 'SLV', unnest(['clean_indicators', 'clean_model_params', 'clean_eaf_ratios'])
    UNION ALL SELECT 'GLD', unnest(['forecast_modeled', 'forecast_fallback', 'crude_steel_forecast',
                                    'bof_eaf_forecast', 'raw_material_demand'])
    UNION ALL SELECT 'MARTS', 'global_steel_dashboard'
)
SELECT layers.table_name, layer, count(stored.table_name) AS row_count,
       count(DISTINCT country) AS country_count, sum(measure)::DECIMAL(28,6) AS measure_sum
FROM layers LEFT JOIN stored ON stored.table_name = layers.table_name
GROUP BY ALL
