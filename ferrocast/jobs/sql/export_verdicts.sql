-- uses: export_records
WITH headers AS (
    SELECT file_name, len(fields) AS width,
           CASE WHEN starts_with(file_name, 'models_') THEN width >= 7
                WHEN starts_with(file_name, 'indicators_') THEN
                     fields[:6] = ['Location', 'Indicator', 'Sector', 'Nace code', 'Source', 'Contact email']
                     AND [regexp_replace(f, '^Y', '') FOR f IN fields[7:]] = range(1995, 2034)::VARCHAR[]
           END AS passes
    FROM export_records WHERE line_no = 1
)
SELECT file_name, line_no, fields, passes IS TRUE AS accepted,
       (passes AND line_no > 1 AND len(fields) = width) IS TRUE AS loads
FROM export_records LEFT JOIN headers USING (file_name)
