-- uses: output_by_furnace
SELECT *, TRY_CAST(1.6 * bof_production::DECIMAL(24,6) AS DECIMAL(18,6)) AS iron_ore_demand_thousands_tons,
       TRY_CAST(0.8 * bof_production::DECIMAL(24,6) AS DECIMAL(18,6)) AS coking_coal_demand_thousands_tons,
       TRY_CAST(1.1 * eaf_production::DECIMAL(24,6) AS DECIMAL(18,6)) AS scrap_demand_thousands_tons
FROM output_by_furnace
