WITH winners AS (
    SELECT * EXCLUDE (published_at, received_at) FROM indicator_releases
    WHERE location IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location, indicator, sector
                               ORDER BY published_at DESC, release_id DESC) = 1
)
SELECT * FROM indicator_sheet s
ANTI JOIN winners w ON w.location = s.location AND w.indicator IS NOT DISTINCT FROM s.indicator
                   AND w.sector IS NOT DISTINCT FROM s.sector
UNION ALL BY NAME
SELECT * FROM winners
