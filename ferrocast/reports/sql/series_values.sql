-- uses: clean_indicators
-- A series' value in each year, beside the nearest earlier and later years that have one.
SELECT *, lag(year) OVER series AS year_before, lag(value) OVER series AS value_before,
       lead(year) OVER series AS year_after, lead(value) OVER series AS value_after
FROM (SELECT country, indicator, sector, year, min(value) AS value, min(nace_code) AS nace_code
      FROM clean_indicators GROUP BY ALL)
WINDOW series AS (PARTITION BY country, indicator, sector ORDER BY year)
