WITH entries AS (FROM $snapshot_entries WHERE backup_id IS NULL)
SELECT listener_id, item_pos,
    CASE WHEN row_number() OVER (PARTITION BY listener_id, played_at_local ORDER BY item_pos) = 1
        THEN 'kept' ELSE 'duplicate' END AS outcome,
    played_at_local, song_name, artists, album
FROM entries WHERE fault IS NULL
UNION ALL
SELECT listener_id, item_pos, fault, NULL, NULL, NULL, NULL FROM entries WHERE fault IS NOT NULL
