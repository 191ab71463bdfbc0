-- uses: clean_indicators
SELECT indicator, year, stated::DECIMAL(28,6) AS stated_total, ifnull(summed, 0)::DECIMAL(28,6) AS country_total,
       ifnull(countries, 0) AS countries, (country_total - stated_total)::DECIMAL(28,6) AS gap,
       gap::DOUBLE / nullif(stated, 0) AS gap_share
FROM (SELECT indicator, year, sum(value) AS stated FROM sheet_cells
      WHERE location = 'Total - World' AND indicator IS NOT NULL AND value IS NOT NULL GROUP BY ALL)
LEFT JOIN (SELECT indicator, year, sum(value) AS summed, count(DISTINCT country) AS countries
           FROM clean_indicators GROUP BY ALL) USING (indicator, year)
