-- uses: country_year_facts, sheet_cells, share_cells, param_numbers
WITH pairs AS (
    SELECT c.country, c.year, c.location, c.indicator, c.sector, c.source, c.contact_email, c.cell AS value_cell,
           p.slope AS slope_cell, p.intercept AS intercept_cell,
           TRY_CAST(p.numbers[2]::DECIMAL(19,6) * c.value + p.numbers[3] AS DECIMAL(18,6)) AS tons
    FROM sheet_cells c JOIN param_numbers p ON p.location = c.country AND p.indicator_used = c.indicator
    WHERE c.is_country AND p.is_country AND NOT contains(p.best_correlation, '-')
      AND p.numbers[1] >= if(contains(p.best_correlation, '%'), 70, 0.7)
)
SELECT f.country, f.year, f.forecast_method, f.crude_steel_tons_thousands, f.eaf_ratio,
       p.* EXCLUDE (country, year, tons), s.indicator AS eaf_indicator, s.source AS eaf_source, s.cell AS eaf_cell
FROM country_year_facts f
LEFT JOIN pairs p ON f.forecast_method = 'modeled' AND p.country = f.country AND p.year = f.year
                 AND p.tons = f.crude_steel_tons_thousands
LEFT JOIN share_cells s ON s.country = f.country AND s.year = f.year AND s.pct = f.eaf_ratio::DECIMAL(30,8) * 100
QUALIFY row_number() OVER (
    PARTITION BY f.country, f.year
    ORDER BY p.location, p.indicator, p.sector, p.source, p.contact_email, p.value_cell, p.slope_cell,
             p.intercept_cell, s.indicator, s.source, s.cell
) = 1
