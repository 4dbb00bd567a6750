SELECT listener_id, current_streak FROM $listening_streaks
