-- The stored plays and the new polled ones, each with what orders it by arrival.
SELECT listener_id, played_at_local, played_at_utc, song_name, artists, album, play_id, false AS is_new FROM plays
UNION ALL BY NAME
SELECT *, true AS is_new FROM $unstored_plays
