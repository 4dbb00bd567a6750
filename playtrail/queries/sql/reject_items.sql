SELECT batch_id, item_pos, listener_id, reason, played_at FROM $checked_items WHERE reason IS NOT NULL
UNION ALL
SELECT batch_id, -1, listener_id, 'unreadable_page', NULL FROM $page_documents WHERE document IS NULL
