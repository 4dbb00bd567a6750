SELECT listener_id, played_at_local, item_pos, song_name, artists, album,
    played_at_local::DATE AS played_at_date, hour(played_at_local)::INT AS played_at_hour,
    dayname(played_at_local) AS played_at_weekday
FROM $clean_snapshot ANTI JOIN plays USING (listener_id, played_at_local)
WHERE outcome = 'kept'
