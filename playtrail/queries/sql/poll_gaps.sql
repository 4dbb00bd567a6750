WITH valid AS (FROM $normalize_plays),
pages AS (
    SELECT batch_id, listener_id,
        greatest(
            (SELECT max(played_at_utc) FROM plays WHERE plays.listener_id = page.listener_id),
            (SELECT max(played_at_utc) FROM valid
                WHERE valid.listener_id = page.listener_id AND valid.batch_id < page.batch_id)
        ) AS known_until,
        (SELECT min(played_at_utc) FROM valid WHERE valid.batch_id = page.batch_id) AS resumes_at
    FROM (SELECT batch_id, listener_id FROM $checked_items GROUP BY ALL HAVING count(*) >= max(page_size)) AS page
)
SELECT *, (epoch_us(resumes_at) - epoch_us(known_until)) // 1000000 AS gap_seconds
FROM pages
WHERE resumes_at > known_until
