-- uses: clean_model_params
SELECT * FROM clean_model_params
