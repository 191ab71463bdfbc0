-- uses: series_values
SELECT ifnull(region, 'Other') AS region, indicator, nace_division, year, count(*) AS series_count,
       count(*) FILTER (value > value_before) AS growing_series,
       median((value::DECIMAL(27,6) - value_before)::DOUBLE / value_before) AS median_growth
FROM (SELECT *, floor(min(nace_code) OVER (PARTITION BY country, indicator, sector))::BIGINT AS nace_division
      FROM series_values)
LEFT JOIN country_regions USING (country)
WHERE year_before = year - 1 AND value_before > 0
GROUP BY ALL
