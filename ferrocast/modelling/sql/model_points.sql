-- uses: clean_indicators, clean_model_params, latest_actuals
-- Each model's x in every year that has one, with the reported output y where there is one.
SELECT i.country, indicator AS indicator_used, i.year, min(value) AS x, min(crude_steel_tons_thousands) AS y
FROM clean_indicators i
JOIN clean_model_params p ON p.country = i.country AND p.indicator_used = i.indicator
LEFT JOIN latest_actuals a ON a.country = i.country AND a.year = i.year
GROUP BY ALL
