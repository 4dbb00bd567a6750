SELECT * FROM $write_snapshot
WHERE listener_id IN (
    SELECT listener_id FROM plays JOIN $listener_settings USING (listener_id)
    GROUP BY listener_id, snapshot_size
    HAVING least(count(*), snapshot_size) != least(count(*), 200)
)
