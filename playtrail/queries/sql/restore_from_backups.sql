SELECT listener_id, played_at_local, entry.song_name, entry.artists, entry.album, backup_id AS first_backup_id,
    count(DISTINCT backup_id) OVER (PARTITION BY listener_id, played_at_local) AS versions,
    play_id IS NOT NULL AS in_history
FROM $snapshot_entries AS entry LEFT JOIN plays USING (listener_id, played_at_local)
WHERE backup_id IS NOT NULL AND fault IS NULL
QUALIFY row_number() OVER (PARTITION BY listener_id, played_at_local ORDER BY backup_id, item_pos) = 1
