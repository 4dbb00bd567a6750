SELECT played_at_date, count(*) AS play_count, count(DISTINCT listener_id) AS listeners,
    list_unique(flatten(list(artists)))::BIGINT AS unique_artists, count(DISTINCT (song_name, artists)) AS unique_songs
FROM plays
GROUP BY ALL
