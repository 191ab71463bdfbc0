-- uses: raw_material_demand
SELECT f.* EXCLUDE (id), bof_production, eaf_production, iron_ore_demand_thousands_tons,
       coking_coal_demand_thousands_tons, scrap_demand_thousands_tons,
       row_number() OVER (PARTITION BY id
                          ORDER BY bof_production, eaf_production, iron_ore_demand_thousands_tons,
                                   coking_coal_demand_thousands_tons, scrap_demand_thousands_tons) = 1 AS first_match
FROM (SELECT *, row_number() OVER () AS id FROM crude_steel_forecast) f
LEFT JOIN bof_eaf_forecast USING (country, year)
LEFT JOIN raw_material_demand USING (country, year)
