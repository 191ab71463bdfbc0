-- uses: share_cells
SELECT country AS location, indicator, year, cell, pct AS eaf_ratio_pct,
       (pct::DECIMAL(30,6) * 0.01)::DECIMAL(18,8) AS eaf_ratio
FROM share_cells
