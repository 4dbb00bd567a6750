WITH debuts AS (
    SELECT listener_id, chart, debut, count(*) AS subjects
    FROM (SELECT listener_id, chart, subject, min(played_at_date) AS debut FROM $chart_mentions GROUP BY ALL)
    GROUP BY ALL
),
days AS (
    SELECT listener_id, played_at_date, sum(day.plays) OVER so_far::BIGINT AS plays,
        played_at_date - start_date + 1 AS current_streak,
        max(played_at_date - start_date + 1) OVER so_far AS longest_streak
    FROM $active_days AS day JOIN $streak_runs USING (listener_id)
    WHERE played_at_date BETWEEN start_date AND end_date
    WINDOW so_far AS (PARTITION BY listener_id ORDER BY played_at_date)
)
SELECT listener_id, played_at_date, plays,
    coalesce(sum(subjects) FILTER (chart = 'artist'), 0)::BIGINT AS unique_artists,
    sum(subjects) FILTER (chart = 'album')::BIGINT AS unique_albums,
    sum(subjects) FILTER (chart = 'song')::BIGINT AS unique_songs,
    current_streak, longest_streak
FROM days JOIN debuts USING (listener_id)
WHERE debut <= played_at_date
GROUP BY ALL
