-- uses: crude_steel_forecast, stated_ratios
SELECT country, year, ifnull(region, 'Other') AS region, tons AS crude_steel_tons_thousands,
       ifnull(ratio, 0) AS eaf_ratio,
       (tons::DECIMAL(19,6) * eaf_ratio)::DECIMAL(18,6) AS eaf_production,
       (tons - eaf_production)::DECIMAL(18,6) AS bof_production,
       if(tons > 0, TRY_CAST(1.6 * bof_production::DECIMAL(24,6) AS DECIMAL(18,6)), NULL)
           AS iron_ore_demand_thousands_tons,
       if(tons > 0, TRY_CAST(0.8 * bof_production::DECIMAL(24,6) AS DECIMAL(18,6)), NULL)
           AS coking_coal_demand_thousands_tons,
       if(tons > 0, TRY_CAST(1.1 * eaf_production::DECIMAL(24,6) AS DECIMAL(18,6)), NULL)
           AS scrap_demand_thousands_tons,
       method AS forecast_method, tonnages > 1 OR ifnull(ratios, 0) > 1 AS disputed
FROM (SELECT country, year, method, min(crude_steel_tons_thousands) AS tons,
             count(DISTINCT crude_steel_tons_thousands) AS tonnages
      FROM crude_steel_forecast WHERE country IS NOT NULL GROUP BY ALL)
LEFT JOIN (SELECT country, year, count(DISTINCT eaf_ratio) AS ratios FROM clean_eaf_ratios GROUP BY ALL)
     USING (country, year)
LEFT JOIN stated_ratios USING (country, year)
LEFT JOIN country_regions USING (country)
