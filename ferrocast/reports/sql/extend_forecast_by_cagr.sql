-- uses: country_year_facts, stated_growth
SELECT country, (base_year + ahead)::INTEGER AS year, base_year, cagr,
       tons * pow(1 + cagr, ahead) AS crude_steel_tons_thousands
FROM (SELECT *, unnest(range(1, 2034 - base_year)) AS ahead
      FROM (SELECT country, max(year) AS base_year, arg_max(crude_steel_tons_thousands, year) AS tons
            FROM country_year_facts WHERE forecast_method <> 'swip_fallback' GROUP BY ALL))
JOIN stated_growth USING (country)
WHERE tons > 0
