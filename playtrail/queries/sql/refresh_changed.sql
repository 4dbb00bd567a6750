WITH merged AS (
    SELECT *, strftime(played_at_local, '%d/%m/%Y - %H:%M:%S') AS played_at,
        row_number() OVER (
            PARTITION BY listener_id ORDER BY is_new DESC, play_id DESC, batch_id DESC, item_pos DESC
        ) AS age
    FROM $merged_history JOIN $listener_settings USING (listener_id)
),
favourites AS (
    SELECT listener_id, artist AS top_artist
    FROM (SELECT listener_id, unnest(artists) AS artist FROM merged)
    GROUP BY listener_id, artist
    QUALIFY row_number() OVER (PARTITION BY listener_id ORDER BY count(*) DESC, artist) = 1
)
SELECT listener_id, count(*) FILTER (is_new) AS new_plays, coalesce(max(play_count), 0) + new_plays AS total_plays,
    count(*) FILTER (age <= snapshot_size) AS entries,
    arg_max(played_at, age) FILTER (age <= snapshot_size) AS first_played_at,
    arg_min(played_at, age) AS last_played_at,
    max(top_artist) AS top_artist, count(DISTINCT (song_name, artists)) AS unique_songs
FROM merged LEFT JOIN play_counters USING (listener_id) LEFT JOIN favourites USING (listener_id)
GROUP BY listener_id
HAVING new_plays > 0
