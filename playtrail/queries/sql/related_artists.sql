WITH heard AS (SELECT listener_id, artist, count(*) OVER (PARTITION BY artist) AS audience FROM $listener_artists)
SELECT artist, row_number() OVER (PARTITION BY artist ORDER BY similarity DESC, related_artist)::INT AS related_rank,
    related_artist, shared_listeners, similarity
FROM (
    SELECT a.artist, b.artist AS related_artist, count(*) AS shared_listeners,
        count(*) / (a.audience + b.audience - count(*)) AS similarity
    FROM heard AS a JOIN heard AS b ON a.listener_id = b.listener_id AND a.artist != b.artist
    GROUP BY a.artist, b.artist, a.audience, b.audience
)
QUALIFY related_rank <= 10
