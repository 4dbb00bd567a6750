SELECT listener_id, min(played_at_date) AS start_date, max(played_at_date) AS end_date, count(*) AS run_days,
    sum(plays)::BIGINT AS plays, first(step - 1 ORDER BY played_at_date) AS break_days
FROM (
    SELECT *, count(*) FILTER (step > 1) OVER (PARTITION BY listener_id ORDER BY played_at_date) AS run_no
    FROM (
        SELECT *, played_at_date - lag(played_at_date) OVER (PARTITION BY listener_id ORDER BY played_at_date) AS step
        FROM $active_days
    )
)
GROUP BY listener_id, run_no
