-- uses: series_values, latest_actuals
WITH fits AS (
    SELECT country, indicator AS indicator_used, sector, count(*) AS points, corr(y, value) AS correlation,
           regr_slope(y, value) AS slope, regr_intercept(y, value) AS intercept
    FROM series_values
    JOIN (SELECT country, year, crude_steel_tons_thousands AS y FROM latest_actuals) USING (country, year)
    WHERE NOT regexp_matches(indicator, '(?i)eaf|arc furnace')
    GROUP BY ALL
    HAVING points >= 8 AND min(value) < max(value) AND min(y) < max(y)
)
SELECT *, count(*) OVER (PARTITION BY country) AS candidates,
       if(round(correlation, 9) >= 0.7, 'OE_INDICATOR', 'SWIP') AS primary_indicator
FROM fits
QUALIFY row_number() OVER (PARTITION BY country ORDER BY round(correlation, 9) DESC, indicator_used, sector) = 1
