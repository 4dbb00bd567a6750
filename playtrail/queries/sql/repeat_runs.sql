SELECT first(play_id ORDER BY played_at_utc, play_id) AS first_play_id, listener_id, song_name, artists,
    count(*) AS plays, min(played_at_utc) AS started_at, max(played_at_utc) AS ended_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY listener_id ORDER BY played_at_utc, play_id)
        - row_number() OVER (PARTITION BY listener_id, song_name, artists ORDER BY played_at_utc, play_id) AS run_id
    FROM plays
)
GROUP BY listener_id, song_name, artists, run_id
HAVING count(*) > 1
