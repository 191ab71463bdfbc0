-- uses: clean_model_params
SELECT country, corr, primary_indicator FROM clean_model_params
