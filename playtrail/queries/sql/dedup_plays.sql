SELECT listener_id, played_at_local, played_at_utc, song_name, artists, album, batch_id, item_pos,
    count(*) OVER (PARTITION BY listener_id, played_at_local) AS copies
FROM $normalize_plays
QUALIFY row_number() OVER (PARTITION BY listener_id, played_at_local ORDER BY batch_id, item_pos) = 1
