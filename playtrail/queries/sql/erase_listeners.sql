WITH held AS (
    SELECT listener_id, played_at_utc AS active_at FROM plays
    UNION ALL SELECT listener_id, fetched_at FROM (SELECT DISTINCT * FROM poll_pages)
    UNION ALL SELECT listener_id, NULL FROM listeners
    UNION ALL SELECT listener_id, NULL FROM play_counters
    UNION ALL SELECT listener_id, NULL FROM snapshot_files
    UNION ALL SELECT listener_id, NULL FROM snapshot_backups
    UNION ALL SELECT listener_id, NULL FROM (SELECT DISTINCT * FROM track_exports)
)
SELECT listener_id, max(active_at) AS last_active_at,
    coalesce(last_active_at < TIMESTAMPTZ '2023-10-26 00:00:00+00', false) AS erased,
    if(erased, count(*), 0) AS rows_removed, if(erased, 0, count(*)) AS rows_left,
    if(NOT erased AND listener_id IN (SELECT listener_id FROM plays), 2, 0)::BIGINT AS documents_left
FROM held GROUP BY listener_id
