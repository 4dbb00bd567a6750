SELECT batch_id, item_pos, listener_id, song_name, artists, album, played_at_utc,
    date_trunc('second', timezone(zone_name, played_at_utc)) AS played_at_local,
    played_at_local::DATE AS played_at_date, hour(played_at_local)::INT AS played_at_hour,
    dayname(played_at_local) AS played_at_weekday
FROM $checked_items
WHERE reason IS NULL
