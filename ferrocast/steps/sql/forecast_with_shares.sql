-- uses: country_year_facts
SELECT country, year, crude_steel_tons_thousands, forecast_method, ifnull(r.eaf_ratio, 0) AS eaf_ratio
FROM country_year_facts LEFT JOIN clean_eaf_ratios r USING (country, year)
