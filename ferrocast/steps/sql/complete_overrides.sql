SELECT * FROM analyst_overrides WHERE COLUMNS(*) IS NOT NULL
