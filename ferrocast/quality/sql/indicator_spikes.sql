-- uses: series_values
SELECT country, indicator, sector, year, value, value_before, value_after,
       CASE WHEN value > 3 * greatest(value_before, value_after)::DECIMAL(24,6) THEN 'up'
            WHEN 3 * value::DECIMAL(24,6) < least(value_before, value_after) THEN 'down' END AS direction
FROM series_values
WHERE year_after - year_before = 2 AND least(value_before, value_after) > 0 AND direction IS NOT NULL
