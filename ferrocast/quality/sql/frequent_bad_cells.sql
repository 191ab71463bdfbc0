-- uses: sheet_cells
SELECT cell AS cell_text, count(*) AS approx_count,
       cell IN ('#REF!', '#NAME?', '#ERROR!', '#N/A', 'n/a', 'NULL', '', 'NA', '-', '|') AS listed
FROM sheet_cells
WHERE is_country AND cell IS NOT NULL AND value IS NULL
GROUP BY cell
QUALIFY 100 * count(*) >= sum(count(*)) OVER ()
