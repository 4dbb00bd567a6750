SELECT listener_id, unique_albums FROM $unique_counts
