-- uses: measure_amounts
SELECT year, measure, (row_number() OVER ranking)::INTEGER AS place, country, region, amount,
       amount::DOUBLE / sum(amount) OVER market AS world_share,
       (sum(amount) OVER ranking)::DOUBLE / sum(amount) OVER market AS cumulative_share
FROM measure_amounts
WHERE amount > 0 AND measure NOT IN ('bof', 'eaf')
WINDOW market AS (PARTITION BY year, measure), ranking AS (PARTITION BY year, measure ORDER BY amount DESC, country)
QUALIFY place <= 20
