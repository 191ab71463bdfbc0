-- uses: country_year_facts, latest_actuals
SELECT region, forecast_method, year, count(*) AS countries, sum(actual)::DECIMAL(28,6) AS actual_tons,
       sum(miss)::DOUBLE / sum(actual) AS bias, sum(abs(miss))::DOUBLE / sum(actual) AS weighted_error,
       median(abs(miss)::DOUBLE / actual) AS median_error
FROM (SELECT f.*, a.crude_steel_tons_thousands::DECIMAL(24,6) AS actual, f.crude_steel_tons_thousands - actual AS miss
      FROM country_year_facts f JOIN latest_actuals a USING (country, year))
WHERE actual > 0
GROUP BY ALL
