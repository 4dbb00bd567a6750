SELECT listener_id, zone_name, zone_known, snapshot_size, page_size, zone_known AND numbers_valid AS is_valid
FROM $listener_settings
WHERE listener_id IN (SELECT listener_id FROM listeners UNION SELECT listener_id FROM poll_pages)
