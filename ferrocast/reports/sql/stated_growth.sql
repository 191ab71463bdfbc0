-- uses: clean_model_params
SELECT country, min(cagr) AS cagr FROM clean_model_params WHERE cagr > -1 AND cagr <= 1 GROUP BY ALL
