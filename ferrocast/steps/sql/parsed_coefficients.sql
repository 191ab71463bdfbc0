-- uses: param_numbers
SELECT location, slope AS slope_text, intercept AS intercept_text, numbers[2] AS slope, numbers[3] AS intercept
FROM param_numbers
