-- uses: model_points
SELECT country, indicator_used, year, count(*) OVER past AS training_points,
       regr_slope(y, x) OVER past * x + regr_intercept(y, x) OVER past AS predicted_tons,
       y AS actual_tons, last_value(y) OVER past AS naive_tons
FROM model_points
WHERE y IS NOT NULL
WINDOW past AS (PARTITION BY country, indicator_used ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY training_points >= 8 AND min(x) OVER past < max(x) OVER past
