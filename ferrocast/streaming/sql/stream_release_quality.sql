-- uses: release_rows
SELECT source, date_trunc('week', make_timestamp(epoch_us(published_at)))::DATE AS week_start, count(*) AS releases,
       count(*) FILTER (epoch_us(received_at) - epoch_us(published_at) > 24 * 3600e6) AS late_releases,
       sum(list_count(figures))::BIGINT AS valued_cells,
       sum(len([c FOR c IN cells IF c <> '']) - list_count(figures))::BIGINT AS bad_cells
FROM release_rows
GROUP BY ALL
