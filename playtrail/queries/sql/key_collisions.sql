SELECT listener_id, played_at_local, count(DISTINCT played_at_utc) AS instants,
    count(DISTINCT (song_name, artists)) AS songs,
    CASE WHEN count(DISTINCT date_trunc('second', played_at_utc)) > 1 THEN 'repeated_hour' ELSE 'same_second' END AS kind,
    first(played_at_utc ORDER BY batch_id, item_pos) AS kept_at_utc
FROM $normalize_plays
GROUP BY listener_id, played_at_local
HAVING instants > 1
