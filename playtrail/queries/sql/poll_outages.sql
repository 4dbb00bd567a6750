SELECT listener_id, last_ok_at, next_ok_at, silence // 1000000 AS silent_seconds
FROM (
    SELECT listener_id, fetched_at AS last_ok_at,
        lead(fetched_at) OVER (PARTITION BY listener_id ORDER BY fetched_at) AS next_ok_at,
        epoch_us(coalesce(next_ok_at, (SELECT max(fetched_at) FROM poll_pages))) - epoch_us(fetched_at) AS silence
    FROM (SELECT DISTINCT listener_id, fetched_at FROM $page_documents WHERE json_type(document, 'items') = 'ARRAY')
)
WHERE silence > 32 * 60 * 1000000
