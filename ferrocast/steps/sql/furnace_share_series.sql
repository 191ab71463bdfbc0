SELECT location, indicator, sector, nace_code, source, contact_email
FROM indicator_sheet
WHERE regexp_matches(indicator, '(?i)eaf|arc furnace')
