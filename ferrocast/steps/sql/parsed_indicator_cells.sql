-- uses: sheet_cells
SELECT location, indicator, year, cell, value FROM sheet_cells
