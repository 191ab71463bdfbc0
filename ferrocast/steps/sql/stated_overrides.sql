SELECT * FROM analyst_overrides WHERE crude_steel_tons_thousands IS NOT NULL
