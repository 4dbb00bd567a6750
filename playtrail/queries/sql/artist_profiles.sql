SELECT artist, count(*) AS credits, count(DISTINCT play_id) AS plays, count(*) FILTER (credit_pos = 0) AS lead_plays,
    count(DISTINCT listener_id) AS listeners, count(DISTINCT listener_id) FILTER (days > 1) AS returning_listeners,
    count(DISTINCT (song_name, artists)) AS songs, count(DISTINCT album) AS albums,
    min(played_at_date) AS first_played, max(played_at_date) AS last_played
FROM (SELECT *, count(DISTINCT played_at_date) OVER (PARTITION BY artist, listener_id) AS days FROM $artist_credits)
JOIN plays USING (play_id, listener_id, played_at_date)
GROUP BY artist
