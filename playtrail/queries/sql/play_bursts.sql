SELECT listener_id, max(density) AS peak_plays,
    first(played_at_utc ORDER BY density DESC, played_at_utc) AS peak_at,
    count(*) FILTER (density > 50) AS overflow_plays
FROM (
    SELECT listener_id, played_at_utc, count(*) OVER (
        PARTITION BY listener_id ORDER BY epoch_us(played_at_utc) RANGE BETWEEN 1799999999 PRECEDING AND CURRENT ROW
    ) AS density
    FROM plays
)
GROUP BY listener_id
