SELECT listener_id, unique_songs FROM $unique_counts
