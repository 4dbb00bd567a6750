SELECT listener_id, row_id, played_at_local, song_name,
    CASE WHEN artists_type = 'NULL' THEN [] ELSE list_filter(names, lambda name: name IS NOT NULL) END AS artists, album
FROM $decoded_exports
