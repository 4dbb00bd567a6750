SELECT album, artists[1] AS lead_artist, count(*) AS plays, count(DISTINCT (song_name, artists)) AS songs,
    count(*) OVER (PARTITION BY album) AS lead_artists, count(*) / sum(count(*)) OVER (PARTITION BY album) AS album_share
FROM plays
WHERE len(artists) > 0
GROUP BY album, lead_artist
QUALIFY lead_artists > 1
