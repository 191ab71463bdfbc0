-- uses: param_numbers
SELECT location AS country, indicator_used,
       CASE WHEN NOT contains(best_correlation, '-') THEN
            TRY_CAST(numbers[1]::DECIMAL(30,6) * if(contains(best_correlation, '%'), 0.01, 1.00) AS DECIMAL(18,8))
       END AS corr,
       numbers[2] AS slope, numbers[3] AS intercept,
       TRY_CAST(numbers[4]::DECIMAL(30,6) * if(contains(cagr, '%'), 0.01, 1.00) AS DECIMAL(18,8)) AS cagr,
       if(corr >= 0.7, 'OE_INDICATOR', 'SWIP') AS primary_indicator, swip AS swip_flag
FROM param_numbers
WHERE is_country
