SELECT row_number() OVER (ORDER BY count(*) DESC, song_name, artists)::INT AS chart_rank,
    song_name || ' - ' || coalesce(array_to_string(artists, ', '), '') AS song, count(*) AS plays
FROM plays
GROUP BY song_name, artists
QUALIFY chart_rank <= 10
