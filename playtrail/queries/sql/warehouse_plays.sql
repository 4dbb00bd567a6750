-- What the warehouse holds after both loads, but for the ids, whose choice is open.
SELECT listener_id, played_at_local, 1 + is_new::INT AS load_no, song_name, artists, album FROM $merged_history
