SELECT listener_id, (row_number() OVER (PARTITION BY listener_id ORDER BY play_id) - 1)::INT AS item_pos,
    coalesce(play_count, 0) AS total_plays, song_name, artists, album,
    strftime(played_at_local, '%d/%m/%Y - %H:%M:%S') AS played_at
FROM $retain_last LEFT JOIN play_counters USING (listener_id)
