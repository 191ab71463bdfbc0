-- uses: sheet_rows
SELECT COLUMNS(lambda name: NOT regexp_full_match(name, 'y[0-9]+|cells|figures')),
       unnest(range(2003, 2034))::INTEGER AS year, unnest(cells) AS cell, unnest(figures) AS value
FROM sheet_rows
