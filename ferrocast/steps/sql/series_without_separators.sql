SELECT location, indicator, sector, nace_code, source, contact_email
FROM indicator_sheet
WHERE NOT regexp_matches(location, '^[|][|]|=====|#')
