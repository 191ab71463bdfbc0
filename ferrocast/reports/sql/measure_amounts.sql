-- uses: country_year_facts
SELECT country, region, year,
       unnest(['crude_steel', 'bof', 'eaf', 'iron_ore', 'coking_coal', 'scrap']) AS measure,
       unnest([crude_steel_tons_thousands, bof_production, eaf_production, iron_ore_demand_thousands_tons,
               coking_coal_demand_thousands_tons, scrap_demand_thousands_tons]) AS amount
FROM country_year_facts
