-- uses: global_steel_dashboard
SELECT country, year, method, forecast_rows, distinct_tonnages, ifnull(ratio_rows, 0) AS ratio_rows,
       ifnull(distinct_ratios, 0) AS distinct_ratios, dashboard_rows
FROM (SELECT country, year, count(*) AS dashboard_rows FROM global_steel_dashboard GROUP BY ALL)
JOIN (SELECT country, year, method, count(*) AS forecast_rows,
             count(DISTINCT crude_steel_tons_thousands) AS distinct_tonnages
      FROM crude_steel_forecast GROUP BY ALL) USING (country, year)
LEFT JOIN (SELECT country, year, count(*) AS ratio_rows, count(DISTINCT eaf_ratio) AS distinct_ratios
           FROM clean_eaf_ratios GROUP BY ALL) USING (country, year)
WHERE dashboard_rows > 1
