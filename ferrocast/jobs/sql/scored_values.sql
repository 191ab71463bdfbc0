-- uses: clean_indicators, clean_model_params
SELECT p.*, i.indicator, i.year, i.value,
       TRY_CAST(p.slope::DECIMAL(19,6) * i.value + p.intercept AS DECIMAL(18,6)) AS tons
FROM clean_model_params p
JOIN clean_indicators i ON i.indicator = p.indicator_used AND i.country = p.country
