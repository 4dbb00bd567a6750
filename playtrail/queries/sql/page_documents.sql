-- Each distinct page with its JSON object, null if the payload is anything else.
SELECT batch_id, listener_id, fetched_at, landed_rows,
    CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END AS document
FROM (SELECT batch_id, listener_id, fetched_at, payload, count(*) AS landed_rows FROM poll_pages GROUP BY ALL)
