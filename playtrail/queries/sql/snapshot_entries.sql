-- Every entry of the snapshot files and backups, with its fault if it is not usable.
SELECT listener_id, backup_id, item_pos::INT AS item_pos,
    entry ->> 'played_at' AS played_at,
    CASE WHEN regexp_full_match(played_at, '\d\d?/\d\d?/\d{4} - ([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d')
             AND played_at NOT LIKE '%/0000 %'
        THEN try_strptime(played_at, '%d/%m/%Y - %H:%M:%S') END AS played_at_local,
    coalesce(entry ->> 'song_name', '') AS song_name,
    coalesce(list_filter((entry -> 'artists')::VARCHAR[], lambda name: name IS NOT NULL), []) AS artists,
    coalesce(entry ->> 'album', '') AS album,
    CASE WHEN coalesce(played_at, '') = '' THEN 'no_time'
        WHEN played_at_local IS NULL THEN 'bad_time'
        WHEN json_type(entry, 'song_name') = 'NULL' OR json_type(entry, 'album') = 'NULL' THEN 'null_field'
    END AS fault
FROM (
    SELECT listener_id, backup_id, unnest(tracks) AS entry, generate_subscripts(tracks, 1) - 1 AS item_pos
    FROM $snapshot_documents
)
