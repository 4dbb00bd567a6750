-- A row for each credit, album and song of a play. The subject identifies it and breaks ties.
SELECT listener_id, played_at_date, 'artist' AS chart, [artist] AS subject, artist AS name FROM $artist_credits
UNION ALL SELECT listener_id, played_at_date, 'album', [album], album FROM plays
UNION ALL SELECT listener_id, played_at_date, 'song', [song_name] || artists,
    song_name || ' - ' || coalesce(array_to_string(artists, ', '), '') FROM plays
