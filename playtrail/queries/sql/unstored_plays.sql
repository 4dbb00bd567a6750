SELECT * EXCLUDE (copies) FROM $dedup_plays ANTI JOIN plays USING (listener_id, played_at_local)
