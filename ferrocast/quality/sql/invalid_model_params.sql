-- uses: param_numbers
SELECT location AS country, column_name, cell_text, count(*) AS occurrences
FROM (SELECT location, unnest(['best_correlation', 'slope', 'intercept', 'cagr']) AS column_name,
             unnest([best_correlation, slope, intercept, cagr]) AS cell_text, unnest(numbers) AS number
      FROM param_numbers WHERE is_country)
WHERE cell_text NOT IN ('#REF!', '#NAME?', '#ERROR!', '#N/A', 'n/a', 'NULL', '')
  AND NOT (column_name = 'best_correlation' AND contains(cell_text, '-'))
  AND (number IS NULL
       OR column_name IN ('best_correlation', 'cagr') AND NOT contains(cell_text, '%') AND abs(number) >= 10000000000)
GROUP BY ALL
