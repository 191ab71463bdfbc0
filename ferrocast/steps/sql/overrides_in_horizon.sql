SELECT * FROM analyst_overrides WHERE year BETWEEN 2003 AND 2033
