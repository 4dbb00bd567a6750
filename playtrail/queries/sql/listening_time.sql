WITH gaps AS (
    SELECT *, if(step <= 1800000, step, NULL) AS gap
    FROM (
        SELECT *, (epoch_us(played_at_utc)
            - epoch_us(lag(played_at_utc) OVER (PARTITION BY listener_id ORDER BY played_at_utc, play_id))) // 1000 AS step
        FROM plays
    )
),
timed AS (
    SELECT *, coalesce(
        quantile_disc(nullif(gap, 0), 0.5) OVER (PARTITION BY song_name, artists),
        (SELECT quantile_disc(nullif(gap, 0), 0.5) FROM gaps),
        0
    ) AS song_ms
    FROM gaps
)
SELECT listener_id, date_trunc('month', played_at_date)::DATE AS play_month, count(*) AS plays,
    sum(least(gap, song_ms))::BIGINT AS listened_ms, count(*) FILTER (gap > 0 AND gap < song_ms / 2) AS skipped_plays
FROM timed
GROUP BY ALL
