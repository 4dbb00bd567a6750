SELECT listener_id, played_at_date, count(*) AS plays FROM plays GROUP BY ALL
