-- uses: unmatched_country_labels, country_year_facts
SELECT label, stray.year, stray.forecast_method, stray.crude_steel_tons_thousands, meant.country, meant.region,
       meant.forecast_method AS country_method, meant.crude_steel_tons_thousands AS country_tons
FROM (SELECT DISTINCT label, suggestion FROM unmatched_country_labels)
JOIN country_year_facts stray ON stray.country = label
JOIN country_year_facts meant ON meant.country = suggestion AND meant.year = stray.year
