SELECT window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, artist)::INT AS chart_rank,
    artist, count(*) AS plays
FROM (
    SELECT artist, to_timestamp((floor(epoch_us(played_at_utc) / 21600000000) - unnest(range(4))) * 21600) AS window_start
    FROM (SELECT played_at_utc, unnest(artists) AS artist FROM plays)
)
GROUP BY window_start, artist
QUALIFY chart_rank <= 10
