SELECT listener_id,
    CASE WHEN payload IS NULL THEN 'missing' WHEN document IS NULL THEN 'corrupt' ELSE 'ok' END AS status,
    total_plays,
    coalesce(len(tracks), 0) AS entries,
    coalesce(list_unique(list_transform(tracks, lambda entry: entry ->> 'played_at')), 0)::BIGINT AS distinct_times,
    tracks[-1] ->> 'played_at' AS last_played_at
FROM (FROM $snapshot_documents WHERE backup_id IS NULL) FULL JOIN listeners USING (listener_id)
