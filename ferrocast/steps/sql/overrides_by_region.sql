SELECT * REPLACE (ifnull(region, 'Other') AS region) FROM analyst_overrides LEFT JOIN country_regions USING (country)
