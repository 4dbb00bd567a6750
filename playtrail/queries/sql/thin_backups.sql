WITH RECURSIVE versions AS MATERIALIZED (
    SELECT backup_id, listener_id, row_number() OVER (PARTITION BY listener_id ORDER BY backup_id) AS place,
        backup_id = max(backup_id) OVER (PARTITION BY listener_id) AS is_last
    FROM $snapshot_documents
    WHERE backup_id IS NOT NULL AND document IS NOT NULL
),
held AS MATERIALIZED (
    SELECT backup_id, list(backup_id) OVER (PARTITION BY listener_id, played_at_local, song_name, artists, album) AS holders
    FROM (
        SELECT DISTINCT backup_id, listener_id, played_at_local, song_name, artists, album
        FROM $snapshot_entries WHERE backup_id IS NOT NULL AND fault IS NULL
    )
),
contents AS MATERIALIZED (
    SELECT versions.*, count(holders) AS plays, list(DISTINCT holders) FILTER (list_max(holders) = backup_id) AS leaving
    FROM versions LEFT JOIN held USING (backup_id)
    GROUP BY ALL
),
walk(listener_id, place, kept) AS (
    SELECT DISTINCT listener_id, 0::BIGINT, []::BIGINT[] FROM versions
    UNION ALL
    SELECT contents.listener_id, contents.place,
        CASE WHEN is_last OR len([holders FOR holders IN leaving IF NOT list_has_any(holders, kept)]) > 0
            THEN list_append(kept, backup_id) ELSE kept END
    FROM walk JOIN contents ON contents.listener_id = walk.listener_id AND contents.place = walk.place + 1
),
chosen AS (SELECT listener_id, max_by(kept, place) AS kept FROM walk GROUP BY listener_id)
SELECT backup_id, listener_id,
    CASE WHEN plays IS NULL THEN 'unreadable' WHEN list_contains(kept, backup_id) THEN 'kept' ELSE 'dropped' END AS outcome,
    coalesce(plays, 0) AS plays,
    count(*) FILTER (list_intersect(holders, kept) = [backup_id]) AS sole_plays
FROM snapshot_backups LEFT JOIN contents USING (backup_id, listener_id) LEFT JOIN chosen USING (listener_id)
LEFT JOIN held USING (backup_id)
GROUP BY ALL
