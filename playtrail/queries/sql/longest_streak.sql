SELECT listener_id, longest_streak FROM $listening_streaks
