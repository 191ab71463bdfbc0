-- uses: sheet_rows
SELECT location,
       CASE WHEN location IS NULL OR country = '' THEN 'no_location'
            WHEN starts_with(location, '||') OR contains(location, '=====') THEN 'separator'
            WHEN contains(location, '#') THEN 'hash'
            WHEN NOT is_country THEN 'sentinel'
            ELSE 'no_values' END AS reason,
       count(*) AS row_count
FROM sheet_rows
WHERE NOT is_country OR list_count(figures) = 0
GROUP BY ALL
