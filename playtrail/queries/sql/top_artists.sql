SELECT row_number() OVER (ORDER BY count(*) DESC, artist)::INT AS chart_rank, artist, count(*) AS plays
FROM $artist_credits
GROUP BY artist
QUALIFY chart_rank <= 10
