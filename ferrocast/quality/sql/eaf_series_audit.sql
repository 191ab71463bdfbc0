-- uses: share_cells
SELECT country, indicator, count(pct) AS ratio_cells, count(*) FILTER (pct < 0 OR pct > 100) AS out_of_range_cells,
       count(TRY_CAST(replace(cell, '%', '') AS DECIMAL(18,6))) FILTER (contains(cell, '%') AND regexp_full_match(
           replace(cell, '%', ''), '[[:space:]]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[[:space:]]*')
       ) AS lost_percent_cells,
       (bool_and(pct BETWEEN 0 AND 1) AND bool_or(pct > 0)) IS TRUE AS looks_fractional,
       NOT regexp_matches(indicator, '(?i:arc furnace)|(^|[^A-Za-z])(?i:eaf)($|[^A-Za-z])') AS false_match
FROM share_cells
WHERE year >= 2003
GROUP BY country, indicator
HAVING out_of_range_cells > 0 OR lost_percent_cells > 0 OR looks_fractional OR false_match
