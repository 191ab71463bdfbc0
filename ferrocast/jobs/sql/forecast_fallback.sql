-- uses: clean_model_params
SELECT country, 2023 AS year, 1000::DECIMAL(18,6) AS crude_steel_tons_thousands, swip_flag AS method
FROM clean_model_params
WHERE method = 'SWIP'
