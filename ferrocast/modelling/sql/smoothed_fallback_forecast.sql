-- uses: latest_actuals, forecast_modeled
WITH RECURSIVE runs AS (
    SELECT country, year, crude_steel_tons_thousands::DOUBLE AS y,
           year - row_number() OVER (PARTITION BY country ORDER BY year) AS run
    FROM latest_actuals ANTI JOIN forecast_modeled USING (country)
), histories AS (
    SELECT country, max(year) AS last_year, list(y ORDER BY year) AS ys FROM runs GROUP BY country, run
    QUALIFY run = max(run) OVER (PARTITION BY country) AND count(*) >= 5
), states(country, last_year, ys, alpha, beta, seen, level, trend, squared_error) AS (
    SELECT *, unnest([0.2, 0.4, 0.6, 0.8])::DOUBLE, 1, ys[1], 0e0, 0e0
    FROM (SELECT *, unnest([0.2, 0.4, 0.6, 0.8])::DOUBLE FROM histories)
    UNION ALL
    SELECT country, last_year, ys, alpha, beta, seen + 1, f + alpha * e, 0.9 * trend + alpha * beta * e,
           squared_error + e * e
    FROM (SELECT *, level + 0.9 * trend AS f, ys[seen + 1] - f AS e FROM states WHERE seen < len(ys))
), best AS (
    SELECT * FROM states WHERE seen = len(ys)
    QUALIFY row_number() OVER (PARTITION BY country ORDER BY squared_error, alpha, beta) = 1
)
SELECT country, (last_year + ahead)::INTEGER AS year, alpha, beta,
       level + trend * sum(pow(0.9, ahead)) OVER (PARTITION BY country ORDER BY ahead) AS crude_steel_tons_thousands
FROM (SELECT *, unnest(range(1, 2034 - last_year)) AS ahead FROM best)
