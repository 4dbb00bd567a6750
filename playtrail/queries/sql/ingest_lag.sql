SELECT stored_date, count(*) AS plays,
    min(lag) FILTER (100 * place >= 50 * day_plays) AS median_lag,
    min(lag) FILTER (100 * place >= 95 * day_plays) AS p95_lag,
    max(lag) AS max_lag, count(*) FILTER (lag > 86400) AS late_plays, count(DISTINCT played_at_date) AS dates_touched
FROM (
    SELECT timezone('UTC', created_at)::DATE AS stored_date, played_at_date,
        floor((epoch_us(created_at) - epoch_us(played_at_utc)) / 1000000)::BIGINT AS lag,
        row_number() OVER (PARTITION BY stored_date ORDER BY lag) AS place,
        count(*) OVER (PARTITION BY stored_date) AS day_plays
    FROM plays
    WHERE created_at IS NOT NULL
)
GROUP BY stored_date
