SELECT batch_id, item_pos::INT AS item_pos, listener_id,
    item ->> 'played_at' AS played_at,
    item -> 'track' ->> 'name' AS song_name,
    list_transform((item -> 'track' -> 'artists')::JSON[], lambda artist: artist ->> 'name') AS artists,
    item -> 'track' -> 'album' ->> 'name' AS album
FROM (
    SELECT batch_id, listener_id, unnest(items) AS item, generate_subscripts(items, 1) - 1 AS item_pos
    FROM (SELECT *, (document -> 'items')::JSON[] AS items FROM $page_documents)
)
