-- The indicator sheet with its horizon cells as a list, and whether a row describes a country.
SELECT * EXCLUDE (stem), stem AS country,
       coalesce(NOT (starts_with(location, '||') OR contains(location, '#') OR contains(location, '=====')
                     OR location IN ('Manufacturing', 'WSA and file calculation match')
                     OR stem IN ('', 'Total - World')), false) AS is_country,
       [CASE WHEN (NOT contains(c, '-') OR regexp_full_match(c, '-[0-9]+[.]?[0-9]*'))
              AND regexp_full_match(translate(c, ' ,$%', ''),
                                    '[[:space:]]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[[:space:]]*')
             THEN TRY_CAST(translate(c, ' ,$%', '') AS DECIMAL(18,6)) END FOR c IN cells] AS figures
FROM (SELECT *, split_part(trim(location, ' '), ':', 1) AS stem,
             list_value(*COLUMNS('^y20(0[3-9]|[1-3][0-9])$')) AS cells
      FROM indicator_sheet)
