-- Snapshot files (without a backup_id) and backups, each with its JSON object if it is one.
SELECT listener_id, backup_id, payload, document,
    (document ->> 'total_plays')::BIGINT AS total_plays, (document -> 'tracks')::JSON[] AS tracks
FROM (
    SELECT *,
        CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END AS document
    FROM (FROM snapshot_files UNION ALL BY NAME FROM snapshot_backups)
)
