-- uses: country_year_facts
SELECT *, (crude_steel_tons_thousands::DECIMAL(19,6) * eaf_ratio)::DECIMAL(18,6) AS eaf_production,
       (crude_steel_tons_thousands - eaf_production)::DECIMAL(18,6) AS bof_production
FROM (SELECT f.country, f.year, f.crude_steel_tons_thousands, r.year AS ratio_year, ifnull(ratio, 0) AS eaf_ratio
      FROM country_year_facts f ASOF LEFT JOIN stated_ratios r ON f.country = r.country AND f.year >= r.year)
