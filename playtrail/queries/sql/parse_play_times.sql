SELECT batch_id, item_pos, played_at, played_at_utc FROM $timed_items
