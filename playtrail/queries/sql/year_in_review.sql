WITH subjects AS (
    SELECT *, play_year = min(play_year) OVER (PARTITION BY listener_id, chart, subject) AS is_new
    FROM (
        SELECT listener_id, year(played_at_date)::INT AS play_year, chart, subject, name, count(*) AS n
        FROM $chart_mentions
        GROUP BY ALL
    )
),
favourites AS (
    SELECT listener_id, play_year, count(*) FILTER (chart = 'artist') AS unique_artists,
        count(*) FILTER (chart = 'artist' AND is_new) AS new_artists,
        first(name ORDER BY n DESC, subject) FILTER (chart = 'artist') AS top_artist,
        first(name ORDER BY n DESC, subject) FILTER (chart = 'album') AS top_album,
        first(name ORDER BY n DESC, subject) FILTER (chart = 'song') AS top_song
    FROM subjects
    GROUP BY ALL
),
calendar AS (
    SELECT listener_id, year(played_at_date)::INT AS play_year, sum(day.plays)::BIGINT AS plays, count(*) AS active_days,
        first(played_at_date ORDER BY day.plays DESC, played_at_date) AS busiest_date,
        max(least(played_at_date - start_date + 1, dayofyear(played_at_date))) AS longest_streak
    FROM $active_days AS day JOIN $streak_runs USING (listener_id)
    WHERE played_at_date BETWEEN start_date AND end_date
    GROUP BY ALL
)
SELECT listener_id, play_year, plays, active_days, unique_artists, new_artists, top_artist, top_album, top_song,
    busiest_date, longest_streak
FROM calendar JOIN favourites USING (listener_id, play_year)
