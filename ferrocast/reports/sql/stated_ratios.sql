-- uses: clean_eaf_ratios
SELECT country, year, min(eaf_ratio) AS ratio FROM clean_eaf_ratios WHERE eaf_ratio BETWEEN 0 AND 1 GROUP BY ALL
