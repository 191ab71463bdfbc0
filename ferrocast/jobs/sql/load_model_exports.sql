-- uses: export_verdicts
SELECT file_name, fields[1] AS location, fields[2] AS indicator_used, fields[3] AS best_correlation,
       fields[4] AS slope, fields[5] AS intercept, fields[6] AS cagr, fields[7] AS swip
FROM export_verdicts
WHERE loads AND starts_with(file_name, 'models_')
