SELECT listener_id, count(play_id) AS plays, count(DISTINCT played_at_date) AS active_days,
    printf('%.1f', count(play_id) / greatest(count(DISTINCT played_at_date), 1))::DOUBLE AS daily_average
FROM plays FULL JOIN listeners USING (listener_id)
GROUP BY ALL
