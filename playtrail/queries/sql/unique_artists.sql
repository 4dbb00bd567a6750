SELECT listener_id, unique_artists FROM $unique_counts
