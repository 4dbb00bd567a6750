SELECT listener_id, sum(run_days)::BIGINT AS active_days, max(end_date) AS last_active,
    coalesce(max(least(end_date, DATE '2024-10-25') - start_date + 1)
        FILTER (start_date <= DATE '2024-10-25' AND end_date >= DATE '2024-10-24'), 0) AS current_streak,
    max(run_days) AS longest_streak
FROM $streak_runs
GROUP BY listener_id
