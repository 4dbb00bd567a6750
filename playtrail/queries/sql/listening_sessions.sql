SELECT listener_id, session_no, min(played_at_utc) AS started_at, max(played_at_utc) AS ended_at, count(*) AS plays,
    count(DISTINCT (song_name, artists)) AS unique_songs, list_unique(flatten(list(artists)))::BIGINT AS unique_artists
FROM (
    SELECT *, 1 + count(*) FILTER (pause > 1800000000)
        OVER (PARTITION BY listener_id ORDER BY played_at_utc, play_id) AS session_no
    FROM (
        SELECT *, epoch_us(played_at_utc)
            - epoch_us(lag(played_at_utc) OVER (PARTITION BY listener_id ORDER BY played_at_utc, play_id)) AS pause
        FROM plays
    )
)
GROUP BY listener_id, session_no
