-- uses: global_steel_dashboard
WITH params AS (SELECT *, count(*) OVER (PARTITION BY country) AS copies FROM clean_model_params),
     dashboard AS (SELECT *, count(*) OVER (PARTITION BY country, year) AS copies FROM global_steel_dashboard),
     results(check_name, checked_rows, failed_rows) AS (
    SELECT 'ratio_in_range', count(*), count(*) FILTER (eaf_ratio < 0 OR eaf_ratio > 1) FROM clean_eaf_ratios
    UNION ALL SELECT 'correlation_in_range', count(*), count(*) FILTER (corr > 1) FROM params
    UNION ALL SELECT 'one_model_per_country', count(*), count(*) FILTER (copies > 1) FROM params
    UNION ALL SELECT 'forecast_has_country', count(*), count(*) - count(country) FROM crude_steel_forecast
    UNION ALL SELECT 'forecast_not_negative', count(*), count(*) FILTER (crude_steel_tons_thousands < 0)
              FROM crude_steel_forecast
    UNION ALL SELECT 'one_row_per_country_year', count(*), count(*) FILTER (copies > 1) FROM dashboard
    UNION ALL SELECT 'split_adds_up', count(*), count(*) FILTER (
                         bof_production::DECIMAL(24,6) + eaf_production IS DISTINCT FROM crude_steel_tons_thousands)
              FROM dashboard
)
SELECT *, failed_rows = 0 AS passed FROM results
