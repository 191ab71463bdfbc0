SELECT location, indicator, nace_code AS nace_text,
       TRY_CAST(regexp_extract(nace_code, '[0-9]+([.][0-9]+)?') AS DECIMAL(18,6)) AS nace_code
FROM indicator_sheet
