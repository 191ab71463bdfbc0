-- uses: country_year_facts
SELECT region, year, forecast_method, count(*) AS countries, sum(tons)::DECIMAL(28,6) AS crude_steel_tons_thousands,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY region, year) AS country_share,
       count(*) - count(ratio) AS assumed_bof_countries,
       sum(if(ratio IS NULL, tons, 0))::DECIMAL(28,6) AS assumed_bof_tons
FROM (SELECT * RENAME (crude_steel_tons_thousands AS tons) FROM country_year_facts)
LEFT JOIN stated_ratios USING (country, year)
GROUP BY region, year, forecast_method
