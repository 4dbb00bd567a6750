SELECT listener_id, coalesce(play_count, 0) AS counter, coalesce(stored, 0) AS history_plays,
    counter - history_plays AS drift,
    CASE WHEN drift = 0 THEN 'equal' WHEN drift > 0 THEN 'counter_ahead' ELSE 'history_ahead' END AS status,
    total_plays AS snapshot_total, coalesce(total_plays > counter, false) AS counter_lost
FROM play_counters
FULL JOIN (SELECT listener_id, count(*) AS stored FROM plays GROUP BY ALL) USING (listener_id)
FULL JOIN (FROM $snapshot_documents WHERE backup_id IS NULL) USING (listener_id)
