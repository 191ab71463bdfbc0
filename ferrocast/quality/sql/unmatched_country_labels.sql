-- uses: clean_indicators, clean_model_params, clean_eaf_ratios
WITH labels(found_in, label) AS (
    SELECT 'clean_indicators', country FROM clean_indicators
    UNION ALL SELECT 'clean_model_params', country FROM clean_model_params
    UNION ALL SELECT 'clean_eaf_ratios', country FROM clean_eaf_ratios
    UNION ALL SELECT 'analyst_overrides', country FROM analyst_overrides WHERE country IS NOT NULL
), strays AS (
    SELECT found_in, label, count(*) AS row_count FROM labels ANTI JOIN country_regions ON label = country GROUP BY ALL
)
SELECT found_in, label, row_count, min(country) AS suggestion, arg_min(region, country) AS suggested_region
FROM strays
LEFT JOIN country_regions ON lower(trim(split_part(label, ':', 1), ' ' || chr(160)))
                           = lower(trim(split_part(country, ':', 1), ' ' || chr(160)))
GROUP BY ALL
