-- Each listener's credits of each artist.
SELECT listener_id, artist, count(*) AS plays FROM $artist_credits GROUP BY ALL
