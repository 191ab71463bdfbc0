-- uses: competing_forecasts
WITH thresholds AS (SELECT (unnest(range(50, 100, 5)) * 0.01)::DECIMAL(3,2) AS threshold),
     offers AS (
    SELECT country, year, crude_steel_tons_thousands AS tons, if(method = 'manual_override', 1, 3) AS tier, 1 AS corr
    FROM competing_forecasts WHERE method <> 'modeled' AND country IS NOT NULL
    UNION ALL SELECT country, year, tons, 2, corr FROM scored_values WHERE tons IS NOT NULL
), chosen AS (
    SELECT * FROM offers JOIN thresholds ON corr >= threshold
    QUALIFY row_number() OVER (PARTITION BY threshold, country, year ORDER BY tier, tons) = 1
)
SELECT threshold, year, count(*) FILTER (tier = 1) AS override_countries,
       count(*) FILTER (tier = 2) AS modeled_countries, count(*) FILTER (tier = 3) AS fallback_countries,
       ifnull(sum(tons), 0)::DECIMAL(28,6) AS crude_steel_tons_thousands
FROM (SELECT threshold, unnest(range(2003, 2034))::INTEGER AS year FROM thresholds)
LEFT JOIN chosen USING (threshold, year)
GROUP BY ALL
