-- uses: latest_actuals
WITH curves AS (
    SELECT country, count(*) AS points, regr_slope(z, year) AS slope, regr_intercept(z, year) AS intercept,
           max(year) AS last_year
    FROM (SELECT *, eaf_tons_thousands::DOUBLE / crude_steel_tons_thousands AS share, ln(share / (1 - share)) AS z
          FROM latest_actuals WHERE eaf_tons_thousands > 0 AND eaf_tons_thousands < crude_steel_tons_thousands)
    GROUP BY country HAVING points >= 5
)
SELECT country, year, points, 1 / (1 + exp(-(slope * year + intercept))) AS eaf_ratio
FROM (SELECT *, unnest(range(last_year + 1, 2034))::INTEGER AS year FROM curves)
