SELECT play_id, listener_id, played_at_utc,
    CASE WHEN zone_known THEN date_trunc('second', timezone(zone_name, played_at_utc)) END AS played_at_local
FROM plays JOIN $listener_settings USING (listener_id)
