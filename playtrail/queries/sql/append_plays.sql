SELECT listener_id, played_at_local, played_at_utc, played_at_local::DATE AS played_at_date,
    song_name, artists, album, is_new
FROM $merged_history
