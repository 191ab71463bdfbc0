-- uses: sheet_cells
SELECT * EXCLUDE (location, is_country, cell)
         REPLACE (split_part(trim(sector, ' '), ',', 1) AS sector,
                  TRY_CAST(regexp_extract(nace_code, '[0-9]+([.][0-9]+)?') AS DECIMAL(18,6)) AS nace_code)
FROM sheet_cells
WHERE is_country AND value IS NOT NULL
