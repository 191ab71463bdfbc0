-- uses: fit_country_models
WITH fits AS (
    SELECT country, indicator_used, points, slope, intercept, max(year) AS last_year, avg(x) AS mean_x,
           regr_sxx(y, x) AS spread_x, sum(pow(y - slope * x - intercept, 2)) AS squared_error
    FROM fit_country_models JOIN model_points USING (country, indicator_used)
    WHERE y IS NOT NULL GROUP BY ALL
)
SELECT country, indicator_used, year, slope * x + intercept AS predicted_tons,
       sqrt(squared_error / (points - 2)) * sqrt(1 + 1 / points + pow(x - mean_x, 2) / spread_x) AS standard_error,
       predicted_tons - 2 * standard_error AS lower_tons, predicted_tons + 2 * standard_error AS upper_tons
FROM fits JOIN model_points USING (country, indicator_used)
WHERE year > last_year
