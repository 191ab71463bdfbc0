-- uses: crude_steel_forecast, clean_eaf_ratios
SELECT country, year, tons AS crude_steel_tons_thousands, share AS eaf_ratio,
       TRY_CAST(tons::DECIMAL(19,6) * share AS DECIMAL(18,6)) AS eaf_production,
       TRY_CAST(tons::DECIMAL(19,6) - eaf_production AS DECIMAL(18,6)) AS bof_production
FROM (SELECT country, year, crude_steel_tons_thousands AS tons, ifnull(eaf_ratio, 0) AS share
      FROM crude_steel_forecast LEFT JOIN clean_eaf_ratios USING (country, year))
