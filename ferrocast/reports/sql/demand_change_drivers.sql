-- uses: country_year_facts
WITH demands AS (
    SELECT country, year, crude_steel_tons_thousands::DECIMAL(20,6) AS tons,
           unnest(['iron_ore', 'coking_coal', 'scrap']) AS material,
           unnest([1.6 * (1 - eaf_ratio), 0.8 * (1 - eaf_ratio), 1.1 * eaf_ratio])::DECIMAL(10,9) AS per_tonne,
           unnest([iron_ore_demand_thousands_tons, coking_coal_demand_thousands_tons, scrap_demand_thousands_tons])
               AS demand
    FROM country_year_facts WHERE crude_steel_tons_thousands > 0
)
SELECT b.country, b.year, b.material, (b.demand - a.demand)::DECIMAL(28,6) AS demand_change,
       (a.per_tonne * (b.tons - a.tons))::DECIMAL(28,6) AS volume_effect,
       (demand_change - volume_effect)::DECIMAL(28,6) AS mix_effect
FROM demands a JOIN demands b ON b.country = a.country AND b.material = a.material AND b.year = a.year + 1
