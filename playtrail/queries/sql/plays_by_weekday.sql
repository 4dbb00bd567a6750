SELECT listener_id, played_at_weekday, count(*) AS plays FROM plays GROUP BY ALL
