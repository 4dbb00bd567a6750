SELECT listener_id, played_at_hour, count(*) AS plays FROM plays GROUP BY ALL
