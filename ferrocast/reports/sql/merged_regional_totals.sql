-- uses: merged_facts
SELECT region, year, count(*) AS countries,
       count(*) FILTER (forecast_method = 'manual_override') AS override_countries,
       sum(ifnull(COLUMNS('thousands'), 0))::DECIMAL(28,6)
FROM merged_facts
GROUP BY region, year
