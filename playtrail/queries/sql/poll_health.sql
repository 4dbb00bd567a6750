SELECT timezone('UTC', date_trunc('hour', timezone('UTC', fetched_at))) AS hour_start,
    sum(landed_rows)::BIGINT AS landed_rows, count(*) AS pages, count(DISTINCT listener_id) AS listeners,
    count(*) FILTER (class = 'unreadable') AS unreadable_pages, count(*) FILTER (class = 'error') AS error_pages,
    count(*) FILTER (class = 'empty') AS empty_pages, count(*) FILTER (class = 'filled') AS filled_pages,
    coalesce(sum(items) FILTER (class = 'filled'), 0)::BIGINT AS item_count
FROM (
    SELECT *, coalesce(json_array_length(document, 'items'), 0) AS items,
        CASE WHEN document IS NULL THEN 'unreadable' WHEN json_type(document, 'error') != 'NULL' THEN 'error'
            WHEN items = 0 THEN 'empty' ELSE 'filled' END AS class
    FROM $page_documents
)
GROUP BY hour_start
