-- uses: scored_values
SELECT country, year, tons AS crude_steel_tons_thousands, 'OE_MODEL' AS method, slope, intercept
FROM scored_values
WHERE corr >= 0.7 AND tons IS NOT NULL
