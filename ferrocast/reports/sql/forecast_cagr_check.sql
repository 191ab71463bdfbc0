-- uses: country_year_facts, stated_growth
SELECT country, min(year) AS first_year, max(year) AS last_year,
       arg_min(crude_steel_tons_thousands, year) AS first_tons, arg_max(crude_steel_tons_thousands, year) AS last_tons,
       pow(last_tons::DOUBLE / first_tons, 1 / (last_year - first_year)) - 1 AS implied_cagr, cagr AS stated_cagr
FROM country_year_facts LEFT JOIN stated_growth USING (country)
WHERE year >= 2023 AND crude_steel_tons_thousands > 0 AND forecast_method <> 'swip_fallback'
GROUP BY country, cagr
HAVING count(*) >= 2
