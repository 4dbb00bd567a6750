WITH times AS (SELECT DISTINCT backup_id, played_at_local FROM $snapshot_entries WHERE fault IS NULL),
versions AS (
    SELECT backup_id, listener_id, lag(backup_id) OVER earlier AS previous_backup_id,
        total_plays - lag(total_plays) OVER earlier AS counter_step
    FROM $snapshot_documents
    WHERE backup_id IS NOT NULL AND document IS NOT NULL
    WINDOW earlier AS (PARTITION BY listener_id ORDER BY backup_id)
),
sizes AS (
    SELECT *,
        (SELECT count(*) FROM times WHERE times.backup_id = versions.backup_id) AS own,
        (SELECT count(*) FROM times WHERE times.backup_id = previous_backup_id) AS previous,
        (SELECT count(DISTINCT played_at_local) FROM times
            WHERE times.backup_id IN (versions.backup_id, previous_backup_id)) AS either
    FROM versions
    WHERE previous_backup_id IS NOT NULL
)
SELECT backup_id, listener_id, previous_backup_id, either - previous AS added, either - own AS evicted,
    counter_step, counter_step - added AS unexplained
FROM sizes
