WITH calendar AS (
    SELECT unnest(generate_series(min(played_at_date), max(played_at_date), INTERVAL 1 DAY))::DATE AS calendar_date
    FROM plays
)
SELECT calendar_date, coalesce(sum(plays) FILTER (played_at_date = calendar_date), 0)::BIGINT AS plays,
    count(DISTINCT listener_id) FILTER (played_at_date = calendar_date) AS listeners_1d,
    count(DISTINCT listener_id) FILTER (played_at_date > calendar_date - 7) AS listeners_7d,
    count(DISTINCT listener_id) AS listeners_28d
FROM calendar LEFT JOIN $active_days ON played_at_date BETWEEN calendar_date - 27 AND calendar_date
GROUP BY calendar_date
