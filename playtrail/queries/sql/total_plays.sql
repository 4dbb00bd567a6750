SELECT batch_id, listener_id, coalesce(gained, 0) AS new_plays,
    (coalesce(play_count, 0) + sum(coalesce(gained, 0)) OVER (PARTITION BY listener_id ORDER BY batch_id))::BIGINT
        AS total_plays
FROM (SELECT DISTINCT batch_id, listener_id FROM poll_pages)
LEFT JOIN (SELECT batch_id, count(*) AS gained FROM $unstored_plays GROUP BY ALL) USING (batch_id)
LEFT JOIN play_counters USING (listener_id)
