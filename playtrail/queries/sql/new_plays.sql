SELECT * FROM $unstored_plays ANTI JOIN $migrate_snapshot USING (listener_id, played_at_local)
