-- uses: forecast_with_shares
SELECT *, TRY_CAST(crude_steel_tons_thousands::DECIMAL(19,6) * eaf_ratio AS DECIMAL(18,6)) AS eaf_production,
       TRY_CAST(crude_steel_tons_thousands::DECIMAL(19,6) - eaf_production AS DECIMAL(18,6)) AS bof_production
FROM forecast_with_shares
