-- uses: series_values
-- Whole millionths keep the division exact.
WITH weighted AS (
    SELECT *, ifnull(year_after - year, 1) AS span,
           (value::DECIMAL(28,6) * 1000000)::HUGEINT * (span - step)
           + (ifnull(value_after, 0)::DECIMAL(28,6) * 1000000)::HUGEINT * step AS millionths
    FROM (SELECT *, unnest(range(ifnull(year_after - year, 1))) AS step FROM series_values)
)
SELECT country, indicator, sector, (year + step)::INTEGER AS year,
       ((sign(millionths) * ((2 * abs(millionths) + span) // (2 * span)))::DECIMAL(24,0) * 0.000001)::DECIMAL(18,6)
           AS value,
       step > 0 AS interpolated
FROM weighted
