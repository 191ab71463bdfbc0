-- uses: series_values
SELECT country, indicator, sector, year, value, year_before AS previous_year,
       value::DECIMAL(27,6) - value_before AS value_change,
       if(value_before > 0, value_change::DOUBLE / value_before, NULL) AS growth_rate
FROM series_values
