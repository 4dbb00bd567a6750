SELECT song_name, artists,
    row_number() OVER (PARTITION BY song_name, artists ORDER BY count(*) DESC, next_song_name, next_artists)::INT
        AS next_rank,
    next_song_name, next_artists, count(*) AS moves,
    count(*) / sum(count(*)) OVER (PARTITION BY song_name, artists) AS move_share
FROM (
    SELECT song_name, artists, lead(song_name) OVER later AS next_song_name, lead(artists) OVER later AS next_artists,
        epoch_us(lead(played_at_utc) OVER later) - epoch_us(played_at_utc) AS pause
    FROM plays
    WINDOW later AS (PARTITION BY listener_id ORDER BY played_at_utc, play_id)
)
WHERE pause <= 1800000000 AND (song_name != next_song_name OR artists != next_artists)
GROUP BY song_name, artists, next_song_name, next_artists
QUALIFY next_rank <= 5
