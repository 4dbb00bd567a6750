WITH exported AS (FROM $decoded_exports)
SELECT listener_id, row_id, 'bad_artists' AS broken_rule FROM exported
    WHERE names IS NULL OR list_count(names) < len(names)
UNION ALL SELECT listener_id, row_id, 'bad_time' FROM exported WHERE played_at_local IS NULL
UNION ALL SELECT listener_id, row_id, 'wrong_date' FROM exported
    WHERE played_at_date != strftime(played_at_local, '%Y-%m-%d')
UNION ALL SELECT listener_id, row_id, 'wrong_hour' FROM exported WHERE played_at_hour != hour(played_at_local)
UNION ALL SELECT listener_id, row_id, 'wrong_weekday' FROM exported WHERE played_at_weekday != dayname(played_at_local)
UNION ALL SELECT listener_id, row_id, 'repeated_key' FROM exported WHERE played_at_local IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY listener_id, played_at_local ORDER BY row_id) > 1
