-- uses: clean_model_params
SELECT * FROM clean_model_params WHERE (corr >= 0.7) IS NOT TRUE
