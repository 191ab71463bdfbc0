-- uses: bof_eaf_forecast
SELECT country, year,
       TRY_CAST(oxygen + electric AS DECIMAL(18,6)) AS total_crude_steel_thousands_tons,
       TRY_CAST(1.6 * oxygen AS DECIMAL(18,6)) AS iron_ore_demand_thousands_tons,
       TRY_CAST(0.8 * oxygen AS DECIMAL(18,6)) AS coking_coal_demand_thousands_tons,
       TRY_CAST(1.1 * electric AS DECIMAL(18,6)) AS scrap_demand_thousands_tons,
       'calculated' AS method
FROM (SELECT *, bof_production::DECIMAL(24,6) AS oxygen, eaf_production::DECIMAL(24,6) AS electric
      FROM bof_eaf_forecast WHERE country IS NOT NULL)
WHERE greatest(iron_ore_demand_thousands_tons, scrap_demand_thousands_tons) > 0
