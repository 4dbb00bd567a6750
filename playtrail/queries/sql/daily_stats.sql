SELECT listener_id, played_at_date, count(*) AS play_count,
    list_unique(flatten(list(artists)))::BIGINT AS unique_artists, count(DISTINCT (song_name, artists)) AS unique_songs
FROM plays
GROUP BY ALL
