SELECT location, indicator_used, texts[1] AS best_correlation, texts[2] AS slope, texts[3] AS intercept,
       texts[4] AS cagr, swip
FROM (SELECT *, [if(t IN ('#REF!', '#NAME?', '#ERROR!', '#N/A', 'n/a', 'NULL', ''), NULL, t)
                 FOR t IN [best_correlation, slope, intercept, cagr]] AS texts
      FROM model_sheet)
