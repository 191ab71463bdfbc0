-- uses: scored_values
SELECT country, indicator, year, value, slope, intercept, primary_indicator, tons AS crude_steel_tons_thousands
FROM scored_values
