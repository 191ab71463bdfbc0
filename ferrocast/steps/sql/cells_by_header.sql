SELECT location, indicator, header[2:]::INTEGER AS year, cell
FROM indicator_sheet UNPIVOT INCLUDE NULLS (cell FOR header IN (COLUMNS('^y[0-9]+$')))
