-- uses: sheet_cells
SELECT source, year, count(*) AS cells,
       count(*) FILTER (kind = 'valued') AS valued_cells, count(*) FILTER (kind = 'empty') AS empty_cells,
       count(*) FILTER (kind = 'error') AS error_cells, count(*) FILTER (kind IS NULL) AS unreadable_cells
FROM (SELECT *, CASE WHEN value IS NOT NULL THEN 'valued'
                     WHEN ifnull(cell, '') = '' THEN 'empty'
                     WHEN cell IN ('#REF!', '#NAME?', '#ERROR!', '#N/A', 'n/a', 'NULL', 'NA', '-', '|') THEN 'error'
                END AS kind
      FROM sheet_cells WHERE is_country)
GROUP BY ALL
