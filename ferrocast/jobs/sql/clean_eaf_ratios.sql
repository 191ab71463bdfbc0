-- uses: share_cells
SELECT country, year, pct AS eaf_ratio_pct, (pct::DECIMAL(30,6) * 0.01)::DECIMAL(18,8) AS eaf_ratio
FROM share_cells
WHERE year >= 2003 AND pct IS NOT NULL
