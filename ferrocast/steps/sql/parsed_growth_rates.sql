-- uses: param_numbers
SELECT location, cagr AS cagr_text,
       TRY_CAST(numbers[4]::DECIMAL(30,6) * if(contains(cagr, '%'), 0.01, 1.00) AS DECIMAL(18,8)) AS cagr
FROM param_numbers
