-- A wall time takes the offset of the day before, unless only that of the day after gives it back.
WITH readings AS (
    SELECT *, timezone(zone_name, played_at_local - INTERVAL 24 HOURS) + INTERVAL 24 HOURS AS earlier,
        timezone(zone_name, played_at_local + INTERVAL 24 HOURS) - INTERVAL 24 HOURS AS later
    FROM (
        SELECT migrated.*, if(zone_known, zone_name, 'Europe/London') AS zone_name
        FROM $migrate_snapshot AS migrated LEFT JOIN $listener_settings USING (listener_id)
    )
),
added AS (
    SELECT listener_id, played_at_local, song_name, artists, album, item_pos, if(
        timezone(zone_name, earlier) != played_at_local AND timezone(zone_name, later) = played_at_local, later, earlier
    ) AS played_at_utc
    FROM readings
    UNION ALL BY NAME FROM $new_plays
)
SELECT play_id, listener_id, song_name, artists, album, played_at_local, played_at_utc, played_at_date, played_at_hour,
    played_at_weekday, created_at, NULL::BIGINT AS batch_id, NULL::INT AS item_pos, false AS is_new
FROM plays
UNION ALL BY NAME
SELECT *, true AS is_new,
    (SELECT coalesce(max(play_id), 0) FROM plays)
        + row_number() OVER (ORDER BY listener_id, batch_id NULLS FIRST, item_pos) AS play_id,
    played_at_local::DATE AS played_at_date, hour(played_at_local)::INT AS played_at_hour,
    dayname(played_at_local) AS played_at_weekday
FROM added
