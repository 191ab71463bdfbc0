SELECT country, year, crude_steel_tons_thousands, eaf_tons_thousands, report_id,
       count(*) OVER (PARTITION BY country, year) AS reports
FROM steel_actuals
WHERE country IS NOT NULL AND year BETWEEN 2003 AND 2033 AND crude_steel_tons_thousands IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY country, year ORDER BY reported_at DESC, report_id DESC) = 1
