-- uses: model_points
SELECT country, indicator_used, count(*) AS points, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       if(min(y) < max(y), corr(y, x), NULL) AS correlation
FROM model_points
WHERE y IS NOT NULL
GROUP BY ALL
HAVING points >= 8 AND min(x) < max(x)
