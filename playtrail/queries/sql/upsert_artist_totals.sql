SELECT listener_id, artist, count(*) AS plays, count(*) FILTER (is_new) AS added,
    max(played_at_local) AS last_played_at,
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'unchanged' END AS merge_action
FROM (SELECT *, unnest(artists) AS artist FROM $merged_history)
GROUP BY listener_id, artist
