-- uses: country_year_facts
WITH totals AS (
    SELECT scope, region, year, count(*) AS countries, sum(ifnull(COLUMNS('thousands|production'), 0))::DECIMAL(28,6)
    FROM (SELECT 'region' AS scope, * FROM country_year_facts
          UNION ALL SELECT 'world', * REPLACE ('World' AS region) FROM country_year_facts)
    GROUP BY scope, region, year
), divisors AS (
    SELECT scope, region, year, crude_steel_tons_thousands AS tons FROM totals WHERE tons > 0
)
SELECT t.*, t.eaf_production::DOUBLE / own.tons AS eaf_share,
       t.crude_steel_tons_thousands::DOUBLE / world.tons AS world_share,
       (t.crude_steel_tons_thousands - earlier.tons)::DOUBLE / earlier.tons AS yoy_growth_rate
FROM totals t
LEFT JOIN divisors own ON (own.scope, own.region, own.year) = (t.scope, t.region, t.year)
LEFT JOIN divisors earlier ON (earlier.scope, earlier.region, earlier.year + 1) = (t.scope, t.region, t.year)
LEFT JOIN divisors world ON world.scope = 'world' AND world.year = t.year
