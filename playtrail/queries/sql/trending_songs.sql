WITH weekly AS (
    SELECT date_trunc('week', played_at_date)::DATE AS week_start, song_name, artists,
        count(DISTINCT listener_id) AS listeners
    FROM plays
    GROUP BY ALL
),
gains AS (
    SELECT week_start, song_name, artists, listeners, coalesce(earlier, 0) AS previous_listeners,
        listeners - previous_listeners AS gain
    FROM weekly
    LEFT JOIN (SELECT week_start + 7 AS week_start, song_name, artists, listeners AS earlier FROM weekly)
        USING (week_start, song_name, artists)
)
SELECT week_start, row_number() OVER (PARTITION BY week_start ORDER BY gain DESC, song_name, artists)::INT AS chart_rank,
    song_name, artists, listeners, previous_listeners, gain
FROM gains
WHERE gain > 0
QUALIFY chart_rank <= 10
