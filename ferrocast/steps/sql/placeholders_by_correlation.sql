-- uses: weakly_correlated_params
SELECT country, 2023 AS year, 1000::DECIMAL(18,6) AS crude_steel_tons_thousands FROM weakly_correlated_params
