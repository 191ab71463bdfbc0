-- Every row of the parameter sheet with its four numeric cells read, in the order of the sheet.
SELECT *, location NOT IN ('', 'Total - World', 'WSA and file calculation match', repeat('|', 43)) AS is_country,
       [CASE WHEN regexp_full_match(t, '[[:space:]]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[[:space:]]*')
             THEN TRY_CAST(t AS DECIMAL(18,6)) END
        FOR t IN [replace(best_correlation, '%', ''), replace(slope, ',', ''), replace(intercept, ',', ''),
                  replace(cagr, '%', '')]] AS numbers
FROM model_sheet
