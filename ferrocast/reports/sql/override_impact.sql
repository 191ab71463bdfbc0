-- uses: country_year_facts
WITH no_overrides AS (FROM analyst_overrides LIMIT 0),
     computed AS (WITH analyst_overrides AS (FROM no_overrides) SELECT * FROM ({{country_year_facts}}))
SELECT country, year, o.crude_steel_tons_thousands AS override_tons, c.crude_steel_tons_thousands AS computed_tons,
       c.forecast_method AS computed_method,
       override_tons::DECIMAL(27,6) - ifnull(computed_tons, 0) AS tons_effect,
       ifnull(o.iron_ore_demand_thousands_tons, 0)::DECIMAL(27,6) - ifnull(c.iron_ore_demand_thousands_tons, 0)
           AS iron_ore_effect,
       ifnull(o.coking_coal_demand_thousands_tons, 0)::DECIMAL(27,6) - ifnull(c.coking_coal_demand_thousands_tons, 0)
           AS coking_coal_effect,
       ifnull(o.scrap_demand_thousands_tons, 0)::DECIMAL(27,6) - ifnull(c.scrap_demand_thousands_tons, 0)
           AS scrap_effect,
       if(computed_tons > 0, tons_effect::DOUBLE / computed_tons, NULL) AS relative_effect
FROM country_year_facts o LEFT JOIN computed c USING (country, year)
WHERE o.forecast_method = 'manual_override'
