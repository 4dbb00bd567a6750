SELECT batch_id, coalesce(item_pos, -1) AS item_pos, listener_id, document IS NOT NULL AS is_readable,
    song_name, artists, album
FROM $page_documents LEFT JOIN $read_pages USING (batch_id, listener_id)
