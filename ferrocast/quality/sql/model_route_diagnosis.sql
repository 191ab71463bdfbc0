-- uses: crude_steel_forecast
SELECT country,
       CASE WHEN country IN (SELECT country FROM forecast_modeled) THEN 'modeled'
            WHEN bool_or(corr >= 0.7 AND slope IS NOT NULL AND intercept IS NOT NULL) THEN 'no_series'
            WHEN bool_or(corr >= 0.7) THEN 'no_coefficients'
            WHEN count(corr) > 0 THEN 'weak_correlation'
            ELSE 'no_correlation' END AS status,
       bool_or(swip_flag = 'SWIP') IS TRUE AS flagged,
       (SELECT count(DISTINCT year) FROM crude_steel_forecast f
        WHERE f.country = p.country AND method = 'manual_override') AS override_years,
       NOT EXISTS (SELECT 1 FROM crude_steel_forecast f WHERE f.country = p.country) AS uncovered
FROM clean_model_params p
GROUP BY country
