SELECT listener_id, row_number() OVER (PARTITION BY listener_id ORDER BY play_id) AS row_id,
    song_name, to_json(artists)::VARCHAR AS artists, album,
    strftime(played_at_local, '%d/%m/%Y - %H:%M:%S') AS played_at,
    strftime(played_at_date, '%Y-%m-%d') AS played_at_date, played_at_hour, played_at_weekday,
    strftime(timezone('UTC', created_at), '%Y-%m-%d %H:%M:%S') AS created_at
FROM plays
