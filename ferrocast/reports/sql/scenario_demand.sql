-- uses: country_year_facts
SELECT scenario, region, year, sum(steel) AS crude_steel_tons_thousands, sum(steel * share) AS eaf_production,
       sum(steel * (1 - share) * iron_ore_factor) AS iron_ore_demand_thousands_tons,
       sum(steel * (1 - share) * coking_coal_factor) AS coking_coal_demand_thousands_tons,
       sum(steel * share * scrap_factor) AS scrap_demand_thousands_tons
FROM (SELECT s.*, region, year, crude_steel_tons_thousands::DOUBLE * output_factor AS steel,
             greatest(0, least(1, eaf_ratio + eaf_shift)) AS share
      FROM country_year_facts JOIN demand_scenarios s ON year >= start_year
      WHERE crude_steel_tons_thousands > 0)
GROUP BY ALL
