-- uses: materials_by_furnace
SELECT * FROM materials_by_furnace WHERE greatest(iron_ore_demand_thousands_tons, scrap_demand_thousands_tons) > 0
