SELECT listener_id, count(*) AS new_plays, coalesce(max(play_count), 0) + count(*) AS total_plays
FROM $unstored_plays LEFT JOIN play_counters USING (listener_id)
GROUP BY listener_id
