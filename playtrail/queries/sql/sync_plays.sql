WITH migrated AS (FROM $migrate_snapshot),
facts AS (
    SELECT listener_id, 'stored' AS fact FROM plays
    UNION ALL SELECT listener_id, 'migrated' FROM migrated
    UNION ALL SELECT listener_id, 'new' FROM $unstored_plays ANTI JOIN migrated USING (listener_id, played_at_local)
    UNION ALL SELECT listener_id, 'rejected' FROM $reject_items WHERE item_pos >= 0
    UNION ALL SELECT listener_id, 'named' FROM poll_pages
    UNION ALL SELECT listener_id, 'named' FROM listeners
    UNION ALL SELECT listener_id, 'named' FROM snapshot_files
    UNION ALL SELECT listener_id, 'named' FROM play_counters
)
SELECT listener_id,
    count(*) FILTER (fact = 'migrated') AS migrated_plays,
    count(*) FILTER (fact = 'new') AS new_plays,
    count(*) FILTER (fact = 'rejected') AS rejected_items,
    coalesce(max(play_count), 0) + new_plays AS total_plays,
    count(*) FILTER (fact IN ('stored', 'migrated', 'new')) AS history_plays,
    new_plays > 0 AS refreshed
FROM facts LEFT JOIN play_counters USING (listener_id)
GROUP BY listener_id
