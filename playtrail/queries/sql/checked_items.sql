-- Every polled item with the reason for refusing it, null if it is valid.
SELECT *,
    CASE WHEN played_at_utc IS NULL THEN 'bad_time'
        WHEN song_name IS NULL OR album IS NULL OR artists IS NULL OR list_count(artists) < len(artists)
            THEN 'missing_field'
        WHEN NOT zone_known THEN 'unknown_zone'
    END AS reason
FROM $timed_items JOIN $listener_settings USING (listener_id)
