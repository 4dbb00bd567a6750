SELECT listener_id, coalesce(first(played_at_hour ORDER BY plays DESC, played_at_hour), 0) AS peak_hour,
    coalesce(max(plays), 0) AS plays
FROM $plays_by_hour FULL JOIN listeners USING (listener_id)
GROUP BY ALL
