SELECT row_number() OVER (ORDER BY count(*) DESC, album)::INT AS chart_rank, album, count(*) AS plays
FROM plays
GROUP BY album
QUALIFY chart_rank <= 10
