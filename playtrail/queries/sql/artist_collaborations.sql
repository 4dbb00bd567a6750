WITH credits AS (SELECT DISTINCT play_id, artist FROM $artist_credits)
SELECT a.artist AS artist_a, b.artist AS artist_b, count(*) AS plays, count(DISTINCT (song_name, artists)) AS songs,
    count(DISTINCT listener_id) AS listeners
FROM plays JOIN credits AS a USING (play_id) JOIN credits AS b USING (play_id)
WHERE a.artist < b.artist
GROUP BY ALL
