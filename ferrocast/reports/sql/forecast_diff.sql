-- uses: country_year_facts, merged_facts
SELECT country, year,
       CASE WHEN a.region IS NULL THEN 'added' WHEN b.region IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
       a.crude_steel_tons_thousands AS old_tons, b.crude_steel_tons_thousands AS new_tons,
       a.eaf_ratio AS old_eaf_ratio, b.eaf_ratio AS new_eaf_ratio,
       a.forecast_method AS old_method, b.forecast_method AS new_method
FROM country_year_facts a FULL JOIN merged_facts b USING (country, year)
WHERE (old_tons = new_tons AND old_eaf_ratio = new_eaf_ratio AND old_method = new_method) IS NOT TRUE
