-- uses: param_numbers
SELECT * EXCLUDE (is_country, numbers) FROM param_numbers WHERE is_country
