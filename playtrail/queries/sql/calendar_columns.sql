SELECT play_id, played_at_local,
    played_at_local::DATE AS played_at_date, hour(played_at_local)::INT AS played_at_hour,
    dayname(played_at_local) AS played_at_weekday
FROM plays
