-- Every cell of the electric-arc series, 1995 to 2033, with the percentage that it spells.
SELECT *,
       CASE WHEN regexp_full_match(cell, '[[:space:]]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[[:space:]]*')
            THEN TRY_CAST(cell AS DECIMAL(18,6)) END AS pct
FROM (SELECT location AS country, indicator, source, unnest(range(1995, 2034))::INTEGER AS year,
             unnest(list_value(*COLUMNS('^y[0-9]+$'))) AS cell
      FROM indicator_sheet
      WHERE regexp_matches(indicator, '(?i)eaf|arc furnace')
        AND location NOT IN ('', 'Total - World', 'WSA and file calculation match', repeat('|', 43)))
