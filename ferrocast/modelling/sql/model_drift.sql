-- uses: fit_country_models
SELECT country, indicator_used, points, stated_slope, stated_intercept, stated_route,
       sqrt(avg(pow(y - stated_slope::DOUBLE * x - stated_intercept, 2))) AS stated_error,
       slope AS refit_slope, intercept AS refit_intercept,
       if(round(correlation, 9) >= 0.7, 'OE_INDICATOR', 'SWIP') AS refit_route,
       sqrt(avg(pow(y - slope * x - intercept, 2))) AS refit_error
FROM (SELECT DISTINCT country, indicator_used, slope AS stated_slope, intercept AS stated_intercept,
             primary_indicator AS stated_route
      FROM clean_model_params WHERE slope IS NOT NULL AND intercept IS NOT NULL)
JOIN fit_country_models USING (country, indicator_used)
JOIN model_points USING (country, indicator_used)
WHERE y IS NOT NULL
GROUP BY ALL
