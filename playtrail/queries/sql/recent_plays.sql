SELECT listener_id,
    row_number() OVER (PARTITION BY listener_id ORDER BY played_at_utc DESC, play_id DESC)::INT AS recency,
    play_id, played_at_utc, song_name, artists, album
FROM plays
QUALIFY recency <= 50
