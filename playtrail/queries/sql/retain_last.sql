SELECT listener_id, play_id, played_at_local, song_name, artists, album
FROM plays JOIN $listener_settings USING (listener_id)
QUALIFY row_number() OVER (PARTITION BY listener_id ORDER BY play_id DESC) <= snapshot_size
