SELECT listener_id,
    row_number() OVER (PARTITION BY listener_id ORDER BY count(*) DESC, song_name, artists)::INT AS chart_rank,
    song_name, artists, count(*) AS plays, max(played_at_date) AS last_played
FROM plays
GROUP BY listener_id, song_name, artists
HAVING DATE '2024-10-25' - last_played >= 90
QUALIFY chart_rank <= 10
