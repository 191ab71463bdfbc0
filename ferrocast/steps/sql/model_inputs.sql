-- uses: scored_values
SELECT country, indicator, year, value, slope, intercept, primary_indicator FROM scored_values
