-- uses: sheet_rows
SELECT location, sector AS sector_text, country, split_part(trim(sector, ' '), ',', 1) AS sector FROM sheet_rows
