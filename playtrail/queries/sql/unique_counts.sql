SELECT listener_id,
    count(DISTINCT subject) FILTER (chart = 'artist') AS unique_artists,
    count(DISTINCT subject) FILTER (chart = 'album') AS unique_albums,
    count(DISTINCT subject) FILTER (chart = 'song') AS unique_songs
FROM $chart_mentions FULL JOIN listeners USING (listener_id)
GROUP BY ALL
