SELECT listener_id, coalesce(current_streak, 0) AS current_streak, coalesce(longest_streak, 0) AS longest_streak
FROM $stream_streaks FULL JOIN listeners USING (listener_id)
