WITH in_force AS (
    SELECT DISTINCT batch_id, (fetched_at >= TIMESTAMPTZ '2024-10-27 12:00:00+00', batch_id) AS turn,
        coalesce(own.zone_name, 'America/New_York') AS zone_name,
        own.zone_name IS NULL OR own.listener_id IN (SELECT listener_id FROM $listener_settings WHERE zone_known) AS known,
        if(own.max_history_size > 0, own.max_history_size, 40) AS snapshot_size,
        if(own.fetch_limit BETWEEN 1 AND 50, own.fetch_limit, 20) AS page_size
    FROM poll_pages LEFT JOIN listeners AS own
        ON own.listener_id = poll_pages.listener_id AND fetched_at >= TIMESTAMPTZ '2024-10-27 12:00:00+00'
),
stored AS (
    SELECT listener_id,
        date_trunc('second', timezone(if(known, in_force.zone_name, 'UTC'), played_at_utc)) AS played_at_local,
        batch_id, item_pos, played_at_utc, song_name, artists, album,
        in_force.zone_name, in_force.snapshot_size, in_force.page_size, turn
    FROM $checked_items JOIN in_force USING (batch_id)
    WHERE known AND coalesce(reason, 'unknown_zone') = 'unknown_zone'
    QUALIFY row_number() OVER (PARTITION BY listener_id, played_at_local ORDER BY turn, item_pos) = 1
)
SELECT * EXCLUDE (turn), row_number() OVER backwards <= first_value(snapshot_size) OVER backwards AS in_snapshot
FROM stored
WINDOW backwards AS (PARTITION BY listener_id ORDER BY turn DESC, item_pos DESC)
