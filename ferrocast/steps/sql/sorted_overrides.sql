SELECT * FROM analyst_overrides ORDER BY country NULLS LAST, year NULLS LAST
