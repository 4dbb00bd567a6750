SELECT exported.*,
    CASE WHEN exported.played_at_local IS NULL THEN 'bad_time'
        WHEN exported.artists IS NULL THEN 'bad_artists'
        WHEN play_id IS NOT NULL THEN 'stored'
        WHEN count(exported.artists) OVER (PARTITION BY listener_id, played_at_local ORDER BY row_id) > 1
            THEN 'duplicate'
        ELSE 'inserted'
    END AS outcome
FROM $convert_tracks AS exported LEFT JOIN plays USING (listener_id, played_at_local)
