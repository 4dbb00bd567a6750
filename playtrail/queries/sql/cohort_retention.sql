WITH members AS (
    SELECT listener_id, date_trunc('month', min(played_at_date))::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM plays
    GROUP BY listener_id
)
SELECT cohort_month, date_diff('month', cohort_month, played_at_date)::INT AS months_since, cohort_size,
    count(DISTINCT listener_id) AS active_listeners, active_listeners / cohort_size AS retention
FROM plays JOIN members USING (listener_id)
GROUP BY cohort_month, months_since, cohort_size
