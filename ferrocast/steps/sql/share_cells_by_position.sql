-- uses: share_cells
SELECT country AS location, indicator, year, cell FROM share_cells
