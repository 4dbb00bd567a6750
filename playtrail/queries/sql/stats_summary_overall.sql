WITH runs AS (
    SELECT min(played_at_date) AS start_date, max(played_at_date) AS end_date, count(*) AS run_days
    FROM (
        SELECT played_at_date, played_at_date - row_number() OVER (ORDER BY played_at_date)::INT AS run_id
        FROM (SELECT DISTINCT played_at_date FROM plays)
    )
    GROUP BY run_id
)
SELECT (SELECT coalesce(sum(play_count), 0)::BIGINT FROM play_counters) AS total_plays,
    (SELECT count(DISTINCT artist) FROM $artist_credits) AS unique_artists,
    (SELECT count(DISTINCT album) FROM plays) AS unique_albums,
    (SELECT count(DISTINCT (song_name, artists)) FROM plays) AS unique_songs,
    (SELECT coalesce(list({'name': artist, 'plays': plays} ORDER BY chart_rank)[:5], []) FROM $top_artists) AS top_artists,
    (SELECT coalesce(list({'name': album, 'plays': plays} ORDER BY chart_rank)[:5], []) FROM $top_albums) AS top_albums,
    (SELECT coalesce(list({'name': song, 'plays': plays} ORDER BY chart_rank)[:5], []) FROM $top_songs) AS top_songs,
    coalesce(max(least(end_date, DATE '2024-10-25') - start_date + 1)
        FILTER (start_date <= DATE '2024-10-25' AND end_date >= DATE '2024-10-24'), 0) AS current_streak,
    coalesce(max(run_days), 0) AS longest_streak,
    printf('%.1f', (SELECT count(*) FROM plays) / coalesce(sum(run_days), 1))::DOUBLE AS daily_average,
    (
        SELECT coalesce(list({'hour': played_at_hour, 'plays': n} ORDER BY played_at_hour), [])
        FROM (SELECT played_at_hour, count(*) AS n FROM plays GROUP BY ALL)
    ) AS plays_by_hour,
    (
        SELECT coalesce(list({'weekday': played_at_weekday, 'plays': n} ORDER BY place), [])
        FROM (SELECT played_at_weekday, isodow(played_at_date) AS place, count(*) AS n FROM plays GROUP BY ALL)
    ) AS plays_by_weekday
FROM runs
